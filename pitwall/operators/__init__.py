"""Reusable DataFrame operators: reductions of repeated deliveries, upsert
and selective merge on partitioned tables, as-of joins, ordered sequences
and graph iterations."""

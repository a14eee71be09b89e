"""The jobs and reports as DataFrame -> DataFrame functions: cleaned tables,
presentation tables, reports and analytics."""

"""Made-up texts for the tests: random words, copies, edits and odd rows."""

import random


def corpus(seed: int = 0, n: int = 60, words: int = 120) -> list[tuple[int, str | None]]:
    """Rows ``(doc_id, text)`` with exact copies, copies with single words
    changed, shared passages, and odd texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["The", "the", "é", "a b", "|"]
    texts = [[rng.choice(vocabulary) for _ in range(rng.randint(5, words))] for _ in range(n)]
    passage = [rng.choice(vocabulary) for _ in range(70)]
    for i in range(n):
        kind = rng.randrange(5)
        base = list(rng.choice(texts))
        if kind == 0:
            texts.append(base)
        elif kind == 1:
            for _ in range(rng.randint(1, 4)):
                base[rng.randrange(len(base))] = rng.choice(vocabulary)
            texts.append(base)
        elif kind == 2:
            at = rng.randrange(len(base))
            texts.append(base[:at] + passage[rng.randrange(15):] + base[at:])
    joined = [" ".join(t).replace("w7 ", "w7\n") for t in texts]
    joined += [None, "", " \n\t ", "one", "One", "two words", "x " * 300, "x " * 200,
               "a b " * 150, "a b " * 90, " ".join(passage), "w1 \x0bw2\x0cw3\r\nw4"]
    rng.shuffle(joined)
    return list(enumerate(joined))

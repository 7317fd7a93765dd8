"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, key string"


def made_up_docs(seed: int = 0) -> list[tuple]:
    """Random prose with copies, altered copies, blank, null and repeated rows; two columns have clashing names."""
    rng = random.Random(seed)
    words = ["the", "of", "and", *[f"w{i}é" if i % 7 == 0 else f"Word{i}" for i in range(300)]]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    base = " ".join(rng.choices(words, k=200))
    for _ in range(12):
        altered = base.split()
        for _ in range(rng.randint(0, 12)):
            altered[rng.randrange(200)] = rng.choice(words)
        texts.append(" ".join(altered))
    texts += [texts[3]] * 4 + ["", "  \n\t ", None, "one", "One", "a b c a b c a b c\nx\nx\n\nx", "ab\u0085c \x0b d", "#$ % the"]
    texts.append(" ".join(rng.choices(words, k=20_000)))
    rows = [(i * 3 + 1, t, rng.choice(["en", "fr", None]), rng.choice(["a", "a", "b", None]), "x", "y")
            for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return [*rows, rows[0], rows[0], (None, base, "en", "a", None, None), (None, None, None, None, None, None)]

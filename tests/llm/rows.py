"""Small made-up documents with copies, shared passages and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def texts(seed: int = 7, n: int = 60) -> list[tuple[int, str | None]]:
    rng = random.Random(seed)
    word = lambda: rng.choice(["ba", "Ko", "ñu", "le", "ti", "x1", "SU", "é,", "-"]) + rng.choice(["ra", "mi", "to", ".", "so"])
    line = lambda k: " ".join(word() for _ in range(k))
    shared = [line(30) for _ in range(3)]
    out: list[tuple[int, str | None]] = []
    for i in range(n):
        body = line(rng.randint(0, 60))
        kind = rng.random()
        if kind < 0.3:
            body = f"{body}\n{rng.choice(shared)}  {line(8)}"
        elif kind < 0.5 and out:
            parts = (out[rng.randrange(len(out))][1] or "").split(" ")
            if kind < 0.4:
                parts[rng.randrange(len(parts))] = word()
            body = " ".join(parts)
        out.append((i * 3 + 1, body))
    out += [(900, None), (901, ""), (902, " \t\n"), (903, "same " * 400), (904, "same " * 400), (905, "a" * 700), (2, "one"), (3, "one")]
    rng.shuffle(out)
    return out


def frame(spark, rows, parts: int = 3):
    return spark.createDataFrame([(i, t, "en", "src0", len(t or "")) for i, t in rows], SCHEMA).repartition(parts)

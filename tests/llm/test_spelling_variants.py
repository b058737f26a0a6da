import random
import re
import zlib
from collections import Counter

from barmart.llm.spelling_variants import spelling_variants, vocabulary
from tests.llm.rows import frame


def plain_vocabulary(rows, every=199, shortest=6, least=5):
    found = Counter()
    for i, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c < "\x80" else c for c in run)
            h = zlib.crc32(f"{i}:{run}".encode())
            if every and i is not None and h % every == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            found[run] += len(run) >= shortest
    return {w: n for w, n in found.items() if n >= least}


def near(a, b):
    """Whether exactly one edit leads from one word to the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(words, ratio=5):
    forms, out = {}, {}
    for w, n in words.items():
        others = [v for v in words if near(w, v)]
        best = min(others, key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= ratio * n else None
        out[w] = [len(others), forms[w]]
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        out[w].append(root)
    return {(w, f, r, words[w], k, f and words[f]) for w, (k, f, r) in out.items()}


def test_equals_comparing_all_words(spark):
    rng, words = random.Random(4), {}
    for _ in range(150):
        w = "".join(rng.choices("abé÷", k=rng.randint(5, 9)))
        for _ in range(rng.randint(0, 6)):
            words[w] = rng.choice([5, 5, 6, 25, 26, 130, 700, 4000])
            i, c = rng.randrange(len(w)), rng.choice("abéz")
            w = rng.choice([w[:i] + w[i + 1 :], w[:i] + c + w[i:], w[:i] + c + w[i + 1 :]]) or w
    words |= {"x" * 240: 900, "x" * 239: 5, "x" * 100 + "y" + "x" * 139: 7, "aaaaaaa": 5, "aaaaaa": 30, "aaaaa": 200}
    got = spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long").repartition(3))
    want = plain_variants(words)
    assert sum(r[2] not in (r[0], r[1]) for r in want) > 5, "some roots should be several steps away"
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)


def test_vocabulary_with_and_without_slips(spark):
    rng = random.Random(8)
    pool = ["".join(rng.choices(["ka", "Lo", "É", "ñu", "st"], k=rng.randint(2, 6))) for _ in range(60)]
    rows = [(i, rng.choice([" ", ", ", "7"]).join(rng.choices(pool, k=80))) for i in range(120)]
    rows += [(900, None), (901, ""), (5, rows[5][1]), (902, "same " + "longword " * 5000)]
    docs = frame(spark, rows)
    for every in (199, 3, None):
        assert {tuple(r) for r in vocabulary(docs, slip_every=every).collect()} == set(plain_vocabulary(rows, every).items())
    nameless = frame(spark, [(None, "longword " * 9)])
    assert [tuple(r) for r in vocabulary(nameless, slip_every=3).collect()] == [("longword", 9)]


def test_no_words(spark):
    assert spelling_variants(vocabulary(frame(spark, [(1, "a b c"), (2, None)]))).collect() == []

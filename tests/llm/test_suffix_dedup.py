import hashlib

import numpy as np
import pytest

from barmart.llm.suffix_dedup import multikey_groups, remove_repeated_strings
from tests.llm.rows import SCHEMA, frame, texts


def expected(rows, n):
    seen, out = set(), {}
    for i, t in sorted(rows):
        data = (t or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - n + 1):
            if data[k : k + n] in seen:
                gone[k : k + n] = b"\1" * n
            seen.add(data[k : k + n])
        spans = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        out[i] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


@pytest.mark.parametrize(("n", "chunk"), [(100, 400_000), (24, 400_000), (24, 40), (100, 500)])
def test_same_as_looking_up_every_string(spark, n, chunk):
    rows = texts()
    want = expected(rows, n)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(frame(spark, rows), n, cells=1 << 16, chunk=chunk).collect()}
    assert {i: x for i, x in got.items() if x != want[i]} == {}
    assert len(got) == len(want) and sum(x[1] for x in want.values()) > 1000


def test_digest_and_empty_table(spark):
    rows = [(1, "é" * 80), (2, "x" + "é" * 80)]
    got = {r.doc_id: r.kept_sha256 for r in remove_repeated_strings(frame(spark, rows), digest=True, cells=1 << 16).collect()}
    assert got == {i: hashlib.sha256(x[3]).hexdigest() for i, x in expected(rows, 100).items()}
    assert remove_repeated_strings(spark.createDataFrame([], SCHEMA), cells=1 << 16).collect() == []


def test_multikey_groups():
    data = np.frombuffer(b"abcdefghijkl--abcdefghijkl--abcdefghijkX", np.uint8)
    got = multikey_groups(data, np.array([0, 14, 28, 1, 15]), np.array([0, 0, 0, 0, 1]), 12)
    assert got[0] == got[1] >= 0 and list(got[2:]) == [-1, -1, -1]

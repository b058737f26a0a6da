import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from barmart.llm.packing import best_fit, pack, pack_documents, sequences, tokenizer_definition
from tests.llm.rows import SCHEMA, frame, texts

LENGTH = 256


@pytest.fixture(scope="module")
def definition():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_definition()


def test_pieces_and_sequences_hold_every_token(spark, definition):
    rows = texts() + [(6000, "It's DON'T a--b 12 é, ñ… <|endoftext|> <|ENDOFTEXT|>x x́"), (6001, "word " * 3000)]
    tokenizer = Tokenizer.from_str(definition)
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in rows}
    docs = frame(spark, rows)
    placed = pack_documents(docs, definition, LENGTH).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in placed:
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert len(part) == r.length and r.ids_crc32 == crc32(np.array(part, "<u4").tobytes())
        by_doc[r.doc_id].append((r.piece, r.start, r.length))
        by_sequence[r.sequence_id].append((r.offset, r.length, part))
    for i, all_ids in ids.items():
        assert sorted(by_doc[i]) == [(k, s, min(LENGTH, len(all_ids) - s)) for k, s in enumerate(range(0, len(all_ids), LENGTH))]
    want = []
    for parts in by_sequence.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(q[1] for q in parts[:k]) for k in range(len(parts))]
        assert sum(p[1] for p in parts) <= LENGTH
        want.append([x for p in parts for x in p[2]])
    total = sum(map(len, ids.values()))
    assert len(by_sequence) <= 1.03 * -(-total // LENGTH) + 1
    got = sequences(docs, definition, LENGTH).collect()
    assert sorted(len(r.ids) for r in got) == sorted(map(len, want)) and sum(len(r.ids) for r in got) == total


def test_several_levels_place_every_piece_once(spark):
    rng = random.Random(9)
    sizes = [rng.choice([rng.randint(1, 30), rng.randint(1, 100)]) for _ in range(4000)]
    pieces = spark.createDataFrame([(i, 0, 0, n, i) for i, n in enumerate(sizes)], "doc_id long, piece int, start long, length long, ids_crc32 long")
    for items in (40, 400):  # 100 and 10 tasks at the first level
        by_sequence = defaultdict(list)
        for r in pack(pieces, 100, task_items=items).collect():
            assert r.length == sizes[r.doc_id]
            by_sequence[r.sequence_id].append((r.offset, r.length, r.doc_id))
        assert sorted(i for parts in by_sequence.values() for *_, i in parts) == list(range(len(sizes)))
        for parts in by_sequence.values():
            parts.sort()
            assert [p[0] for p in parts] == [sum(q[1] for q in parts[:k]) for k in range(len(parts))] and parts[-1][0] + parts[-1][1] <= 100
        assert len(by_sequence) <= 1.05 * sum(sizes) / 100


def test_best_fit_uses_few_bins():
    rng = random.Random(4)
    sizes = [rng.randint(1, 100) for _ in range(5000)]
    bins = best_fit(sizes, 100)
    assert sorted(i for b in bins for i in b) == list(range(5000)) and max(sum(sizes[i] for i in b) for b in bins) <= 100
    assert len(bins) <= 1.02 * sum(sizes) / 100


def test_empty_table(spark, definition):
    assert pack_documents(spark.createDataFrame([], SCHEMA), definition).collect() == []

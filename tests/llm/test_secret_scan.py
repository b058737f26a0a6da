"""All credentials here are made up for the tests."""

import hashlib
import random
import re

from barmart.llm.secret_scan import find_secrets, learn_formats, secret_summary
from barmart.llm.string_automata import FormatAutomaton
from tests.llm.rows import SCHEMA, frame, texts

PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
]


def expected(text):
    found = [(m.start(), k, m.end()) for k, (_, p, g, least) in enumerate(PATTERNS) for m in p.finditer(text or "") if len(m[g]) >= least]
    return [f"{PATTERNS[k][0]}:{a}:{b}" for a, k, b in sorted(found)]


def sample():
    rng = random.Random(1)
    hexes = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    rows = texts()
    for i in range(120):
        key = "AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16))
        body = rng.choice([f'tokeñ Token = "{hexes(40)}" x', f"{key} ñ", f"PASSWORD={hexes(18)}", f"api_key: short {hexes(32)}", f"secret='a.b-c_d='{key}"])
        rows.append((3000 + i, f"é {body} plainwordsthatarelong" + "".join(rng.choices("ghijklmnop", k=9))))
    return rows + [(4000, "token=token=abcdefgh12"), (4001, "paſſword=abcdefghijk"), (4002, "AKIA" * 9000), (4003, "ab" * 20000), (4004, hexes(24) + "-" + hexes(4))]


def test_pattern_matches_are_exact_and_stay(spark):
    rows = sample()
    got = {r.doc_id: r for r in secret_summary(frame(spark, rows)).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        want, r = expected(text), got[i]
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(w.startswith(k) for w in want) for k in ("assign", "access", "hex")]
        assert [s for s in r.spans.split(",") if s and not s.startswith("learned")] == want


def test_formats_tell_credentials_from_words(spark):
    formats = learn_formats(frame(spark, sample()))
    docs = frame(spark, [(1, "x 93b0c5d1e7f2a48890aa1b2c plainwordsthatarelongmnopgh"), (2, None)])
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_secrets(docs, formats).collect()}
    assert got == {1: [("learned", 2, 26)], 2: []}
    assert secret_summary(spark.createDataFrame([], SCHEMA)).collect() == []


def test_prefixed_keys_and_short_passwords_get_spans_of_their_own(spark):
    rng = random.Random(7)
    password = lambda: "".join(rng.choice("kmpqrxyz") + rng.choice("23456789") for _ in range(5))
    hexes = lambda: "".join(rng.choices("0123456789abcdef", k=32))
    rows = [(i, f"password: {password()} and plainwords everywhere, some xyzzyplugh" + "k" * (i % 9)) for i in range(80)]
    key, alone = "sk_live_" + hexes(), password()
    rows += [(i, f"key sk_live_{hexes()}") for i in range(100, 140)] + [(900, f"ñ {key} x"), (901, f"try {alone} here"), (902, "plainwords everywhere")]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_secrets(frame(spark, rows), learn_formats(frame(spark, rows))).collect()}
    assert got[900] == [("learned", 2, 42), ("hex", 10, 42)]
    assert got[901] == [("learned", 4, 14)] and got[902] == []


def test_a_token_that_fits_no_format_is_no_secret_however_few_examples_there_are(spark):
    rng = random.Random(4)
    strings = lambda signs, n: FormatAutomaton(["".join(rng.choices(signs, k=20)) for _ in range(n)])
    docs = frame(spark, [(1, "x ++++////++++////++++ y")])
    for n in (20, 130, 500):
        assert find_secrets(docs, {"": strings("ghijk", 500), "hex": strings("0123456789abcdef", n)}).first().spans == []


def test_automaton_merges_states_and_prefers_its_format():
    rng = random.Random(2)
    numbers = FormatAutomaton(["".join(rng.choices("0123456789", k=rng.randint(5, 30))) for _ in range(400)])
    assert numbers.likelihood("1234567890" * 2) > numbers.likelihood("12345x7890" * 2)
    assert numbers.likelihood("7" * 60) > -3

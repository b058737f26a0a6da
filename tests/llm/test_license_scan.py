import re

import pytest

from barmart.llm.license_scan import Automaton, license_notices, license_summary, word_hashes
from barmart.llm.license_templates import LICENSES, PHRASES
from tests.llm.rows import SCHEMA, frame, texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_automaton_accepts_exact_mandatory_wording_only():
    a = Automaton("use this <<beginOptional>>fine <<beginOptional>>and free<<endOptional>><<endOptional>> code by <<var;max=2>> only")
    accepts = lambda text: a.match(word_hashes(text)) > 0
    assert accepts("Use this code, by ONLY") and accepts("use this fine code by me only") and accepts("use this fine and free code by you two only")
    assert not any(map(accepts, ["use this free code by me only", "use that code by me only", "use this code by one two three only", "use this code by me"]))
    with pytest.raises(ValueError):
        Automaton("<<beginOptional>> open")


def written(name, filler="the authors"):
    """A licence as a project would print it: without optional regions, its replaceable ones filled in."""
    text = LICENSES[name][0]
    while "<<beginOptional>>" in text:
        text = re.sub(r"<<beginOptional>>(?:(?!<<beginOptional>>).)*?<<endOptional>>", " ", text, flags=re.DOTALL)
    return re.sub(r"<<var;max=\d+>>", filler, text)


@pytest.mark.parametrize("name", LICENSES)
def test_a_licence_needs_all_its_wording(spark, name):
    whole = written(name)
    sentences = re.split(r"(?<=[.:;])\s+", whole)
    assert len(sentences) > 2
    changed = [" ".join(sentences[:k] + sentences[k + 1 :]) for k in range(len(sentences))]  # made up: each lacks one sentence
    words = whole.split()
    changed += [" ".join([*words[:k], "not", *words[k:]]) for k in range(3, len(words), 9) if "authors" not in words[max(0, k - 2) : k + 2]]
    changed += [whole.replace("the authors", "the " * 13), whole[: whole.rindex(" ")]]
    rows = [(0, f"Copyright 2020\n{whole.upper()} more"), (1, written(name, "")), *enumerate(changed, 2)]
    got = {r.doc_id: (r.labels, r.score) for r in license_summary(frame(spark, rows)).collect()}
    assert got[0] == got[1] == (name, 1.0)
    assert {got[i] for i, _ in rows[2:]} == {("", 0.0)}


def test_phrases_in_every_place(spark):
    rows = texts() + [
        (2000, "CC BY cc-by general, PUBLIC license. all rights reserved"), (2001, "all rights\nreserved " * 900), (2002, "cc"), (2003, "by"),
        (2004, "Released under the MIT License."), (2005, "released under the terms of the mit license"), (2006, "Released under the XIT License"),
        (2007, "x " * 5000 + "Licensed under CC BY-NC 4.0"), (2008, written("mit")),
    ]
    got = {r.doc_id: r for r in license_summary(frame(spark, rows)).collect()}
    for i, text in rows:
        w = WORD.findall((text or "").lower())
        at = {(k, label) for p, label in PHRASES.items() for k in range(len(w)) if w[k : k + len(p.split())] == p.split()}
        r = got[i]
        assert (r.n_words, r.n_base) == (len(w), len(at))
        assert (r.first_word, r.last_word) == ((min(at)[0], max(at)[0]) if at else (None, None))
        assert r.base_labels == ",".join(sorted({x for _, x in at}))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) or not at
    assert [got[i].labels for i in range(2004, 2009)] == ["mit", "mit", "", "cc-by,cc-by-nc", "mit"]
    assert [got[i].score for i in (2000, 2004, 2006, 2008)] == [0.5, 0.75, 0.0, 1.0]


def test_empty_table(spark):
    assert license_notices(spark.createDataFrame([], SCHEMA)).collect() == []

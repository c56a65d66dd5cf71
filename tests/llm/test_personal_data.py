"""Personal identifiers: known forms against the plain patterns, and others by their context.  All of them are made up."""
import random
import re

from coinflow.llm.personal_data import KINDS, find_personal_data, known_identifiers

from .corpus import SCHEMA, corpus, empty, prose

FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_identifiers(text):
    out = []
    for kind in KINDS:
        for m in re.finditer(FORMS[kind], text):
            digits = [int(c) for c in m.group() if c in "0123456789"]
            doubled = [d if k % 2 == 0 else (2 * d) % 10 + 2 * d // 10 for k, d in enumerate(reversed(digits))]
            if (kind == "email" or kind == "ip" and all(int(p) < 256 for p in m.group().split(".")) or
                    kind == "phone" and 9 <= len(digits) <= 15 or
                    kind == "card" and 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0):
                out.append((kind, *m.span()))
    return out


def test_known_forms_equal_the_patterns():
    rng = random.Random(2)
    pieces = ["a@b.cd", "@", ".", "x%y", "1.2.3.4", "255.256", "0007", "4111 1111-1111 1111", "+1 (988) 555-2485", "+", " ", "-", "é🎉", "12", "9", "(", "a-b.c"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 9)))
        assert known_identifiers(text) == plain_identifiers(text), text


def test_very_long_runs_take_linear_time():
    for unit in ("a", "1", "1.", "a.", "@", "a@", "+1", "(", "1 ", ":", "f:", "+1("):
        assert isinstance(known_identifiers(unit * 300_000), list)


def test_identifiers_without_a_known_form_are_found_by_their_context(spark):
    rng = random.Random(3)
    texts = [f"{prose(rng, 20)} phone: +1 ({rng.randint(100, 999)}) 555-{rng.randint(1000, 9999)} {prose(rng, 20)}" for _ in range(60)]
    texts += [f"{prose(rng, 5)} {prose(rng, 1)} {rng.randint(10**8, 10**9)} {prose(rng, 20)}" for _ in range(20)]
    texts += [f"{prose(rng, 4)} phone: (030) 555-1234 {prose(rng, 4)}", None, "", "no numbers"]
    docs = spark.createDataFrame([(i, t, None, 1, 2, None) for i, t in enumerate(texts)], SCHEMA)
    found, patterns = find_personal_data(docs.unionByName(docs.where("doc_id = 80")))
    rows = found.collect()
    learnt = {r.doc_id: [tuple(s) for s in r.learnt] for r in rows if r.learnt}
    start = texts[80].index("(030)")
    assert learnt == {80: [("phone", start, start + len("(030) 555-1234"))]}
    assert len(rows) == len(texts) + 1 and all(p.score >= 0.8 and p.seeds >= 5 for p in patterns.collect())


def test_odd_rows(spark):
    docs, texts = corpus(spark)
    found, _ = find_personal_data(docs.unionByName(docs).selectExpr("if(doc_id = 3, null, doc_id) as doc_id", "text", "n"))
    rows = found.collect()
    assert len(rows) == 2 * len(texts)
    for r in rows:
        assert [tuple(s) for s in r.known] == plain_identifiers(texts[r.doc_id] or "" if r.doc_id is not None else texts[3])
    assert all(t.count() == 0 for t in find_personal_data(empty(spark)))

"""Personal data in texts. All addresses, numbers and names here are made up for the test."""

import random
import re

from pyspark.sql import functions as F

from edgeforge.llm.personal_data import find_personal_data, mask_personal_data

DIRECT = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15),
}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0


def direct(text):
    return sorted((m.start(), m.end(), k) for k, (p, valid) in DIRECT.items() for m in re.finditer(p, text or "") if valid(m[0]))


def test_spans_match_direct_patterns_on_random_text(spark):
    rng = random.Random(2)
    pieces = ["@", ".", "a", "é", "😀", "x_", "-", " ", "+1", "0", "255", "4111111111111111", "12", "192.168.0.1", "b@c.de", "(5)", "%"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(1500)]
    texts += [None, "", "9" * 50_000, "a" * 50_000 + "@", "1.2.3.4 " * 3000, "000000255.1.1.1", "4111 1111-1111 1111  +49 (30) 1234567"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    got = {r.id: sorted((s.start, s.end, s.kind) for s in r.spans if s.kind in DIRECT) for r in find_personal_data(docs).collect()}
    assert got == {i: direct(t) for i, t in enumerate(texts)}


def test_checksums_and_context_decide(spark):
    texts = ["GB82 WEST 1234 5698 7654 32", "GB82 WEST 1234 5698 7654 33", "social security no. 123-45-6789", "part 123-45-6789"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kinds = {r.id: [s.kind for s in r.spans] for r in find_personal_data(docs).collect()}
    assert kinds == {0: ["iban"], 1: [], 2: ["ssn"], 3: []}


def test_numbers_in_sentences_and_lists_are_found(spark):
    many = ", ".join(f"123-45-{n}" for n in range(1000, 1200))
    texts = {
        "DE89370400440532013000 Please confirm": "<iban> Please confirm",
        "DE89 3704 0044 0532 0130 00 BIC COBADEFF": "<iban> BIC COBADEFF",
        "ES12 GB82 WEST 1234 5698 7654 32 7 NO9386011117947 A": "ES12 <iban> 7 <iban> A",
        "DE893704004405320130001 and DE8937040044053201300": "DE893704004405320130001 and DE8937040044053201300",
        "social security numbers: 123-45-6789, 234-56-7890": "social security numbers: <ssn>, <ssn>",
        "123-45-6789 and 234-56-7890 are their SSNs": "<ssn> and <ssn> are their SSNs",
        f"SSN: {many}": "SSN: " + ", ".join(["<ssn>"] * 200),
        f"{many} (SSN)": ", ".join(["<ssn>"] * 200) + " (SSN)",
        "SSN" + " far away" * 9 + " 123-45-6789": "SSN" + " far away" * 9 + " 123-45-6789",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in mask_personal_data(docs).orderBy("doc_id").collect()] == list(texts.values())
    found = {r.id: len(r.spans) for r in find_personal_data(docs).collect()}
    named = {i: sum(masked.count(f"<{kind}>") for kind in ("iban", "ssn")) for i, masked in enumerate(texts.values())}
    assert found == named


def test_masking_keeps_everything_else(spark):
    rows = [(1, "write to jo@ex.org, or +1 (202) 555-0143; card 4111111111111111, not 4111111111111112", "a"), (None, None, None), (2, "", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string")
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert {r.doc_id: r.text for r in masked.collect()} == {
        1: "write to <email>, or <phone>; card <card>, not 4111111111111112", None: None, 2: ""}
    assert find_personal_data(masked).where(F.size("spans") > 0).count() == 0
    assert find_personal_data(docs.limit(0)).count() == 0

import random
import re

from textmill.llm import personal_data as p

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def by_hand(text):
    text = text or ""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [(m.start(), 0, m.end(), "email") for m in EMAIL.finditer(text)]
    found += [(m.start(), 1, m.end(), "ip") for m in IP.finditer(text) if max(map(int, m[0].split("."))) <= 255]
    found += [(m.start(), 2, m.end(), "card") for m in CARD.finditer(text) if 14 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [(m.start(), 3, m.end(), "phone") for m in PHONE.finditer(text) if 10 <= len(digits(m)) <= 15]
    return ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(found))


def test_spans_by_form(documents):
    """All addresses and numbers are made up for the test."""
    rng = random.Random(11)
    parts = ["a@b.c", "x.y+z@mail-1.example.com", "_u@e.org", "@", ".", "-", " ", "é", "漢", "\n", "1.2.3.4", "256.1.1.1", "00255.0.0.01", "1.2.3.4.5.6.7.8",
             "4111 1111 1111 1111", "4111-1111-1111-1111", "79927398713000", "+1 (555) 010-9999", "+44 20 7946 0958 ", "+", "7", "word", "😀"]
    texts = [None, "", "a@b.c@d.e_x@f.g", "1" * 20_000, "a" * 50_000 + "@", "a@b" + ".c" * 20_000, "1.1.1.1 " * 2000, "+1" + " " * 30_000]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(600)]
    texts += ["".join(rng.choices("0123456789 -.+@a", k=40)) for _ in range(600)]
    rows = [(i, t) for i, t in enumerate(texts)]
    found = p.find_personal_data(documents(rows))
    got = {r.doc: r.spans for r in found.select("doc", p.describe(found.base).alias("spans")).collect()}
    assert got == {i: by_hand(t) for i, t in rows}


def test_patterns_find_what_has_no_form(documents):
    """The keys and numbers are made up for the test."""
    rng = random.Random(3)
    key = lambda n: "".join(rng.choices("0123456789abcdef", k=n - 2)) + "1a"
    rows = [(i, f'some words then secret key: "{key(40)}" and of the {rng.randint(1000, 9999)}') for i in range(30)]
    rows += [(100 + i, f"member number of the user{i}@example.org and of the rest of the day of the year") for i in range(30)]
    rows += [(200, 'another secret key: "ZX-1234-5678-QQ" here'), (201, "part of the order A12345678 was late"), (None, None)]
    found = {r.doc: r for r in p.find_personal_data(documents(rows)).collect()}
    spans = [(s.kind, s.start, s.end) for s in found[200].spans]
    assert spans == [("identifier", 21, 36)] and found[200].base == []
    assert found[201].spans == []
    assert all([s.kind for s in found[i].spans] == ["identifier"] for i in range(30))
    assert p.find_personal_data(documents([])).collect() == []


def test_rare_patterns_count_beside_many_common_ones(documents):
    """The addresses and codes are made up for the test."""
    common = lambda i: " ".join(f"a{k} b{k} u{i}@example.org a{k} b{k} so a{k} b{k} so" for k in range(1100))
    rows = [(i, common(i)) for i in range(4)] + [(10 + i, f"my access code v{i}@example.org") for i in range(3)]
    rows += [(20, "my access code ZX-1234-5678")]
    found = {r.doc: r.spans for r in p.find_personal_data(documents(rows)).collect()}
    assert [(s.kind, s.start, s.end) for s in found[20]] == [("identifier", 15, 27)]
    assert [len(found[i]) for i in range(4)] == [1100] * 4


def made_up_key(rng, n):
    return "".join(rng.choices("0123456789abcdef", k=n - 2)) + "1a"


def test_labels_without_white_space_and_long_words(documents):
    """The keys are made up for the test."""
    rng = random.Random(5)
    long_word = "w" * 700
    forms = ["user{} token={}", 'row{} api_key="{}" end', "n{} id:{}", long_word + "{} " + long_word + "  {}"]
    rows = [(10 * i + k, form.format(i if k < 3 else "", made_up_key(rng, 40))) for i in range(6) for k, form in enumerate(forms)]
    rows += [(1000 + k, form.format("x" if k < 3 else "", "AB-1234-5678")) for k, form in enumerate(forms)]
    found = {r.doc: r.spans for r in p.find_personal_data(documents(rows)).collect()}
    for k, _ in enumerate(forms):
        text = dict(rows)[1000 + k]
        assert [(s.start, s.end) for s in found[1000 + k]] == [(text.index("AB-"), text.index("AB-") + 12)]


def test_found_identifiers_support_new_patterns(documents):
    """The keys and codes are made up for the test."""
    rng = random.Random(7)
    codes = [f"QX-{rng.randrange(10**7, 10**8)}" for _ in range(6)]
    rows = [(i, f"his secret word {made_up_key(rng, 40)} too") for i in range(20)]
    rows += [(100 + i, f"his secret word {code} too") for i, code in enumerate(codes)]
    rows += [(200 + i, f"her member code {code} here") for i, code in enumerate(codes)]
    rows += [(300, "her member code ZZ-99998888 here"), (301, "the order number ZZ-77776666 here")]
    found = {r.doc: len(r.spans) for r in p.find_personal_data(documents(rows)).collect()}
    assert found == {i: int(i != 301) for i, _ in rows}


def test_patterns_are_read_alike_in_both_directions(spark):
    rng = random.Random(9)
    parts = ["a", "id:", "=", ":", " ", "\n", "  ", "Key", "é", "::", "x=y", '"', "(", "w" * 120]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(400)]
    df = spark.createDataFrame([(t.strip(" \n"),) for t in texts], "text string")
    for gap in (" ", "\n "):
        read = df.withColumn("text", p.F.concat("text", p.F.lit(gap)))
        last = p.F.element_at(p._patterns_of(p.F.col("text")), -1)
        rows = read.select("text", last.alias("forwards"), p._pattern(p.F.col("text"), p.F.length("text")).alias("backwards")).collect()
        assert [r.text for r in rows if r.forwards != r.backwards] == []

import random
import re

import pytest
from pyspark.sql import functions as F

from crawlframe.llm.private_data import KINDS, find_private_data, identifiers, private_data, private_spans

# All numbers and addresses here are made up for the tests.


def plain_identifiers(text):
    found = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if max(map(int, m[0].split("."))) <= 255:
            found.append((1, *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        odd, even = digits[-1::-2], digits[-2::-2]
        if 16 <= len(digits) <= 19 and (sum(odd) + sum(sum(divmod(2 * d, 10)) for d in even)) % 10 == 0:
            found.append((2, *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= len(re.findall("[0-9]", m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def test_undisguised_identifiers_equal_plain_patterns():
    rng = random.Random(5)
    parts = ["a", "b.", "@", "@a.b", ".", "1", "23", "4539578763621486", " ", "-", "+", "(", ")", "0", "255", "300", "é", "٣"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 18)))
        assert list(identifiers(text)) == plain_identifiers(text), text


@pytest.mark.parametrize("kind, disguised", [
    ("email", "john.doe (at) example (dot) com"),
    ("email", "john dot doe at mail dot example dot com"),
    ("email", "jоhn@exаmple.com"),
    ("email", "x@mail punkt org"),
    ("ip", "one nine two dot one six eight dot one dot one"),
    ("ip", "１９２．１．１．１"),
    ("card", "four five three nine five seven eight seven six three six two one four eight six"),
    ("card", "4539​5787 6362 1486"),
    ("phone", "plus vier eins zwei zwei fünf fünf fünf eins zwei drei"),
    ("phone", "+41 22 555 12 34"),
])
def test_disguised_identifiers_are_found_where_they_stand(kind, disguised):
    text = f"İ 𝄞 see {disguised}, or not"
    assert [(KINDS[k], text[start:end], hidden) for k, start, end, hidden in private_spans(text)] == [(kind, disguised, True)]


@pytest.mark.parametrize("text", [
    "meet me at example.com", "look at the dot on the page", "un deux trois", "one two three four five six seven eight nine", "",
    "1" * 100_000, "a" * 100_000 + "@", "0" * 5_000 + ".1.1", "+1" + " " * 100_000,
])
def test_clean_and_very_long_texts_give_nothing(text):
    assert private_spans(text) == []


def test_report_and_odd_rows(spark, tmp_path):
    rows = [(1, "a@b.de and 1.2.3.4 or c (at) d.com"), (1, "a@b.de"), (2, None), (None, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {(r.doc_id, r.spans): r for r in private_data(spark, str(tmp_path)).collect()}
    assert set(found) == {(1, "email:0:6,email:22:34,ip:11:18"), (1, "email:0:6"), (2, ""), (None, "")}
    first = found[1, "email:0:6,email:22:34,ip:11:18"]
    assert (first.n_email, first.n_ip, first.n_card, first.n_phone) == (1, 1, 0, 0)
    assert first.base_sha256 == spark.range(1).select(F.sha2(F.lit("email:0:6,ip:11:18"), 256)).first()[0]
    extra = spark.createDataFrame([("a@b.de", 3)], "text string, private int")
    assert find_private_data(extra).columns == ["text", "private"]
    assert find_private_data(extra.limit(0)).count() == 0

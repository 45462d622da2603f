"""The filter report against applying the filters one after the other."""

import random
import re
from itertools import permutations

from llm.rows import SCHEMA, documents
from surveyframe.llm.filter_audit import audit_filters, packed, unpacked

LABELS = "doc_id long, quality int, toxic int"


def fails(rows):
    """For each row, the names of the filters that it fails."""
    seen = {}
    for doc_id, text, *_ in rows:
        seen[text or ""] = min(doc_id, seen.get(text or "", doc_id))
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        yield {
            name
            for name, failed in {
                "A": len(words) < 200,
                "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                "D": re.search("[#$%&*|]", text),
                "E": doc_id > seen[text],
            }.items()
            if failed
        }


def test_report_equals_applying_the_filters(spark):
    rows, _ = documents(spark)
    chance = random.Random(1)
    long = [" ".join(f"{chance.choice('aB')}{chance.randint(0, n)}" for _ in range(300)) for n in (9, 500, 900)]
    rows = list(dict.fromkeys(row for row in rows if row[0] is not None))
    texts = long + [long[1] + " $", "ÀB c", *long]
    rows += [(500 + k, text, chance.choice(["en", "de", None, ""]), "mine") for k, text in enumerate(texts)]
    labels = [(row[0], chance.randint(0, 1), chance.randint(0, 1)) for row in rows[::2]] + [(7, None, None), (9999, 1, 1)]
    labels = list({row[0]: row for row in labels}.values())
    good, toxic = ({row[0] for row in labels if row[at] == 1} for at in (1, 2))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = {(r.part, r.filter_order, r.step): r[3:] for r in audit_filters(docs, spark.createDataFrame(labels, LABELS)).collect()}

    wanted, masks = {}, list(fails(rows))
    for part in {row[2] or "" for row in rows}:
        here = [(row[0], mask) for row, mask in zip(rows, masks, strict=True) if (row[2] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = here
            for step, name in enumerate(order):
                gone = [(k, mask) for k, mask in left if name in mask]
                failing = sum(name in mask for _, mask in here)
                left = [row for row in left if name not in row[1]]
                total[name] += len(gone)
                wanted[part, "".join(order), step + 1] = [
                    len(left), len(gone), failing - len(gone), sum(mask == {name} for _, mask in here),
                    sum(k in good for k, _ in gone), sum(k in toxic for k, _ in gone), name,
                ]
        for key in wanted:
            if key[0] == part:
                wanted[key][-1] = total[wanted[key][-1]]
    assert {key: list(row) for key, row in found.items()} == wanted
    nothing = audit_filters(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], LABELS))
    assert nothing.count() == 0


def test_fields_hold_any_count_of_rows():
    most = 2**63 - 1
    assert set(unpacked(packed(31) * most).ravel().tolist()) == {0, most}

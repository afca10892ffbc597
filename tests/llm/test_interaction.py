"""The filter audit against applying every order to every document, on
documents invented here."""

import random
import re
from itertools import permutations

from gustline.llm import interaction

WORDS = "amber basin cedar delta ember fjord grove heron".split()


def test_audit_equals_applying_every_order(spark, scratch):
    r = random.Random(5)
    texts = [None, "", "# one", "ÉÉ AB"]
    for _ in range(60):
        words = [r.choice(WORDS) + (str(r.randrange(99)) if r.random() < 0.9 else "") for _ in range(r.randint(80, 130))]
        texts.append(r.choice([" ", "\n", "  "]).join(words).upper() if r.random() < 0.2 else " ".join(words) + r.choice(["", "", " |"]))
    rows = [(i, r.choice(texts), r.choice(["x", "y", None, ""])) for i in range(150)]
    labels = [(i, r.choice([0, 1, None]), r.choice([0, 1])) for i in range(0, 150, 2)]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, part string, failed int").repartition(4)
    got = interaction.audit(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), scratch).collect()

    def fails(i, text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {f for f, failed in {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any(j < i and (other or "") == text for j, other, _ in rows),
        }.items() if failed}

    good, toxic = ({i for i, *flags in labels if flags[k] == 1} for k in (0, 1))
    want, removals = {}, {}
    for part in ("x", "y", ""):
        docs_of = {i: fails(i, t) for i, t, p in rows if (p or "") == part}
        for order in map("".join, permutations("ABCDE")):
            left = dict(docs_of)
            for step, f in enumerate(order, 1):
                gone = {i for i, failed in left.items() if f in failed}
                left = {i: failed for i, failed in left.items() if i not in gone}
                removals[part, f] = removals.get((part, f), 0) + len(gone)
                earlier = sum(f in failed for failed in docs_of.values()) - len(gone)
                alone = sum(failed == {f} for failed in docs_of.values())
                want[part, order, step] = (len(left), len(gone), earlier, alone, len(gone & good), len(gone & toxic))
    assert len(got) == len(want) == 3 * 120 * 5
    for row in got:
        assert tuple(row)[3:9] == want[row.part, row.filter_order, row.step]
        assert row.shapley == removals[row.part, row.filter_order[row.step - 1]]


def test_repeats_without_ids_and_empty_tables(spark, scratch):
    docs = spark.createDataFrame([(1, "a", "p"), (1, "a", "p"), (2, "a", "p"), (None, "a", "p"), (None, "b", "p")], "doc_id long, text string, part string")
    assert sorted(r.failed for r in interaction.failures(docs, f"{scratch}/a").collect()) == [1, 1, 1, 1, 17]
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert interaction.audit(docs.limit(0), none, f"{scratch}/b").count() == 0

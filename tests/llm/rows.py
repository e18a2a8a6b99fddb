"""Made-up documents for the tests, with nulls, blanks, copies, repeated rows and clashing column names."""

import random
import re

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, count long, label string"


def texts():
    """(doc_id, text): near copies, shared passages and odd rows."""
    dice = random.Random(5)
    words = [a + b for a in "ba ke li mo nu sa té".split() for b in "ra nd st lo wi on".split()]
    passage = " ".join(dice.choices(words, k=30))
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "one"), (4, "ONE"), (5, "one two\none  two\n\none two"), (6, "12 !?")]
    base = dice.choices(words, k=80)
    for i in range(7, 47):
        own = dice.choices(words, k=dice.randint(1, 90))
        if i % 5 == 0:
            own[3:3] = passage.split()
        if i % 4 == 0:
            own = list(base)
            for _ in range(dice.randint(0, 6)):
                own[dice.randrange(80)] = dice.choice(words)
        rows.append((i, " ".join(own)))
    rows += [(50, "long " * 9000 + "end"), (51, rows[12][1]), (52, rows[12][1] + "\n"), (53, rows[12][1])]
    return rows + [rows[20], (None, passage), (None, None)]


def documents(spark, rows=None):
    sources = ["b", "a", None]
    return spark.createDataFrame(
        [(i, t, "en", sources[(i or 0) % 3], 0, 1, 2, "x") for i, t in (texts() if rows is None else rows)], SCHEMA)

"""What a Python worker holds at a time stays small, however long the texts are and whatever ran before."""

import weakref

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from comanda.llm import kept, near_duplicates
from comanda.session import prepare


class Words(dict):
    pass


TEXTS = pa.RecordBatch.from_pydict({"doc_id": [1], "text": ["a b c d e f"]})


@pytest.mark.parametrize("step", [near_duplicates._sign(2), near_duplicates._sets(2), near_duplicates._shingle_rows(2)])
def test_a_step_lets_go_of_what_an_earlier_one_kept(step):
    words = weakref.ref(kept.keep("words", Words))
    assert kept.keep("words", Words) is words()
    assert len(list(step(iter([TEXTS])))) == 1
    assert words() is None


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "size"])

    texts = prepare(spark).range(0, 10_000, 1, 1).select("id", F.expr("repeat('long text ', 400)").alias("text"))
    got = texts.mapInArrow(sizes, "n long, size long").collect()
    assert sum(r.n for r in got) == 10_000
    assert max(r.size for r in got) < 10 << 20

"""Test a scoring task's memory usage outside the JVM. All texts are synthetic."""

import tracemalloc
from random import Random
from unittest.mock import patch

import pyarrow as pa

from pageloom.llm.corpus import Corpus
from pageloom.llm.kernels.text import BLOCK_BYTES
from pageloom.llm.packets import PACKET_SCHEMA, ShuffleRouter
from pageloom.llm.quality.kneser_ney import KneserNey
from tests.builders import make_df
from tests.llm.corpora import documents, prose


def test_peak_memory_does_not_grow_with_block_count(spark):
    docs = documents(spark, [])
    router = ShuffleRouter.between(8)
    model = KneserNey(3, make_df(spark, f"{PACKET_SCHEMA}, part int", []), router)
    map_in_arrow = type(docs).mapInArrow
    with patch.object(
        type(docs), "mapInArrow", autospec=True, side_effect=map_in_arrow
    ) as spy:
        model._sum_weights(Corpus(docs, 0, 0), 0, 2, router)
    send = spy.call_args_list[0].args[1]

    text = prose(Random(0), 400)
    count = BLOCK_BYTES // len(text)
    block = pa.record_batch(
        {"doc_id": range(count), "text": [text] * count, "fold": [0] * count}
    )

    def measure_peak_memory(num_blocks):
        tracemalloc.start()
        try:
            assert all(len(packets) for packets in send(iter([block] * num_blocks)))
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(6) < 1.2 * measure_peak_memory(1)

"""Tests for word splitting against a regex reference and corpus-wide aggregation over blocks."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm.arrays import distinct, sort_hashes
from starloom.llm.blocks import BLOCK_BYTES_SETTING, Blocks
from starloom.llm.rows import select_id_and_text
from starloom.llm.texts import Texts
from tests.helpers import physical_plan
from tests.llm.corpus import documents, edge_case_rows, words


@given(st.lists(st.none() | st.text("ab\x00é \n\t", max_size=40), max_size=6))
def test_word_spans_and_hashes_match_regex_split(column):
    texts = Texts.of(pa.array(column, pa.string()))
    spans = texts.words()
    expected = [word for text in column for word in words(text)]
    assert [
        texts.data[a:b].decode() for a, b in zip(spans.starts, spans.ends)
    ] == expected
    assert spans.counts.tolist() == [len(words(text)) for text in column]
    hashes = texts.hashes(spans).tolist()
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


@given(st.lists(st.integers(0, 20) | st.integers(0, 2**64 - 1)))
def test_sort_is_correct_and_stable_for_poorly_distributed_hashes(values):
    hashes, order = sort_hashes(np.array(values, np.uint64))
    assert hashes.tolist() == sorted(values)
    assert order.tolist() == sorted(range(len(values)), key=values.__getitem__)


def test_totals_cover_all_blocks_and_texts_are_shuffled_once(spark):
    def factorize_words(block):
        texts = Texts.of(block["text"])
        return distinct(texts.hashes(texts.words()))

    def count_words(block, *_):
        keys, inverse = factorize_words(block)
        return keys, np.bincount(inverse)

    def lookup_frequencies(block, first_totals, second_totals):
        return {
            "frequency": (first_totals + second_totals)[factorize_words(block)[1]] // 2
        }

    rows = edge_case_rows(500)
    spark.conf.set(BLOCK_BYTES_SETTING, "1000")
    try:
        blocks = Blocks.of(select_id_and_text(documents(spark, rows)))
    finally:
        spark.conf.unset(BLOCK_BYTES_SETTING)
    result_df = (
        blocks.totals(count_words)
        .totals(count_words)
        .apply(lookup_frequencies, "frequency bigint")
    )
    counts = Counter(word for row in rows for word in words(row[1]))
    assert blocks.count > blocks.partitions
    assert sorted(row[0] for row in result_df.collect()) == sorted(
        map(counts.get, counts.elements())
    )
    plan = physical_plan(result_df).split("Initial Plan")[0]
    assert len(re.findall(r"- Exchange hashpartitioning", plan)) == 5

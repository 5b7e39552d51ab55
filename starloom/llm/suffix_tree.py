"""Score documents with a probabilistic suffix tree over words (Ron, Singer and Tishby, 1996).

Each node is a context: the last few words before a position. The tree is built one level at a time
and sharded by hash, so that it never has to fit on a single machine.

- A context is a candidate if it occurs at least ``min_count`` times in the training texts.
- A candidate becomes a state if its next-word distribution diverges enough from that of its
  parent, the context without its oldest word. Raw frequencies make every sparse context look
  divergent, so the Kullback-Leibler divergence is estimated from leave-one-out counts, using an
  equal-weight mixture of the two distributions, and summed over the occurrences.
- A state's distribution is interpolated with that of its longest proper suffix that is a state,
  using Witten-Bell smoothing. The root adds a pseudocount of 0.5 to every word and to a single
  out-of-vocabulary class.
- Each word is scored using the longest suffix of its history that is a state.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod

from starloom.llm.arrays import (
    lengths_to_offsets,
    distinct,
    extend,
    list_sums,
    records,
    sort_hashes,
)
from starloom.llm.blocks import Blocks
from starloom.llm.rows import select_id_and_text
from starloom.llm.texts import Texts, iter_text_chunks, word_count
from starloom.runtime import pin_parquet_with_count

# The end-of-text token, which also serves as the context of a text's first word.
_END_HASH = np.uint64(0x5555555555555555)
_ROOT_KEY = np.uint64(0)
# Fractions are summed in fixed point so that the result does not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-16

_EVIDENCE_DTYPE = np.dtype(
    [("key", "<u8"), ("count", "<u4"), ("followers", "<i8"), ("divergence", "<i8")]
)
# A context's occurrence count and number of distinct next words; both are 0 unless it is a state.
_STATE_DTYPE = np.dtype([("count", "<i8"), ("followers", "<i8")])

_SCORES_SCHEMA = """doc_id bigint, trained_on boolean, n_tokens bigint, n_known bigint,
             train_tokens bigint, root_score double, score double, mean_depth double"""

# A saved tree stores one level of transitions per depth, plus this extra level for the states.
_STATE_LEVEL = -1
_ENTRIES_PER_ARRAY = 2**16
_TRANSITION_DTYPE = np.dtype([("count", "<i8")])
_ENTRIES_SCHEMA = "level int, key bigint, count bigint, followers bigint"
_ARRAYS_SCHEMA = (
    "level int, key array<bigint>, count array<bigint>, followers array<bigint>"
)


@dataclass(frozen=True)
class SuffixTree:
    """A suffix tree fitted on a table's training rows that can score every row of that table."""

    blocks: Blocks
    growth: "_Growth"

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        train_condition: Column | None = None,
        max_depth: int = 3,
        min_count: int = 50,
        min_divergence: float = 10.0,
    ) -> "SuffixTree":
        """Fit the tree on the rows matching ``train_condition`` (all rows by default).

        Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.
        ``min_divergence`` is in nats. Null text is treated as empty and a null condition as false.
        Duplicate rows are counted each time, and other columns are ignored.
        """
        trained_on = (
            lit(True)
            if train_condition is None
            else coalesce(train_condition, lit(False))
        )
        docs = select_id_and_text(docs, trained_on.alias("trained_on"))
        train_tokens = (
            docs.filter("trained_on").agg(F.sum(word_count("text") + 1)).first()[0] or 0
        )
        blocks = Blocks.of(docs)
        growth = _Growth(max(min_count, 2), min_divergence, train_tokens)
        for _ in range(max_depth + 1):
            blocks = blocks.totals(growth.count_next_level)
        return cls(
            blocks.ask(
                growth.evidence, _EVIDENCE_DTYPE, growth.test_contexts, _STATE_DTYPE
            ),
            growth,
        )

    def scores(self) -> DataFrame:
        """Return one row of scores per document, including duplicates and rows with a null id.

        ``score`` is the log10 probability of the document's ``n_tokens`` tokens, and ``root_score``
        is the same under the root (unigram) model. ``n_known`` counts the tokens seen among the
        ``train_tokens`` training tokens, and ``mean_depth`` is the mean context length of the states
        used. With no training text, every token is out of vocabulary and has probability 1.
        """
        return self.blocks.apply(self.growth.score, _SCORES_SCHEMA)

    def states(self) -> DataFrame:
        """Return the non-root states: ``context``, ``count`` and ``followers`` (distinct next words).

        A context lists its words, oldest first; an empty string marks the start of a text.
        """
        schema = "context array<string>, count bigint, followers bigint"
        return self.blocks.apply(self.growth.list_states, schema).distinct()

    def save(self, path: str) -> None:
        """Write the tree, without its documents, as a new Parquet dataset for ``SavedTree``."""
        block_entries = self.blocks.apply(self.growth.list_entries, _ENTRIES_SCHEMA)
        entries, n_entries = pin_parquet_with_count(block_entries.distinct())
        array_id = pmod("key", math.ceil((n_entries + 1) / _ENTRIES_PER_ARRAY))
        grouped_entries = entries.withColumn("array", array_id).groupBy(
            "level", "array"
        )
        arrays = grouped_entries.applyInArrow(_sorted_arrays, _ARRAYS_SCHEMA)
        arrays.withColumn("min_count", lit(self.growth.min_count)).write.parquet(path)


@dataclass(frozen=True)
class SavedTree:
    """A previously fitted tree, used to score new documents.

    Each row of ``arrays`` holds sorted hashes for one ``level``, with their counts.
    """

    arrays: DataFrame
    depth: int
    min_count: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SavedTree":
        """Load a tree written by ``SuffixTree.save``."""
        saved_tree = spark.read.parquet(path)
        depth, min_count = saved_tree.agg(F.max("level"), F.max("min_count")).first()
        return cls(saved_tree.drop("min_count"), max(depth or 0, 0), min_count or 2)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row of ``docs`` as ``SuffixTree.scores`` would score a held-out document.

        The output omits ``trained_on``. Null text is treated as empty, and other columns are ignored.
        """
        growth = _Growth(self.min_count)

        def get_counts(lookups: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
            return tuple(level["count"] for level in lookups)

        def get_next_level_keys(block: pa.Table, *lookups: np.ndarray) -> np.ndarray:
            return growth.count_next_level(block, *get_counts(lookups))[0]

        def get_context_keys(block: pa.Table, *lookups: np.ndarray) -> np.ndarray:
            return _TreePaths(
                block, get_counts(lookups), growth.min_count
            ).context_order()[0]

        def score_block(block: pa.Table, *lookups: np.ndarray) -> dict:
            return growth.score(block, *get_counts(lookups[:-1]), lookups[-1])

        blocks = Blocks.of(select_id_and_text(docs, lit(False).alias("trained_on")))
        for level in range(self.depth + 1):
            blocks = blocks.look_up(
                get_next_level_keys,
                self.arrays.filter(f"level = {level}"),
                _TRANSITION_DTYPE,
            )
        blocks = blocks.look_up(
            get_context_keys,
            self.arrays.filter(f"level = {_STATE_LEVEL}"),
            _STATE_DTYPE,
        )
        return blocks.apply(score_block, _SCORES_SCHEMA).drop("trained_on")


def _sorted_arrays(entries: pa.Table) -> pa.Table:
    order = np.argsort(entries["key"].to_numpy().view(np.uint64))
    offsets = pa.array([0, len(order)], pa.int32())
    names = ("key", *_STATE_DTYPE.names)
    lists = [
        pa.ListArray.from_arrays(offsets, entries[name].to_numpy()[order])
        for name in names
    ]
    return pa.table([entries["level"][:1], *lists], ["level", *names])


@dataclass(frozen=True)
class _Level:
    """A block's transitions at one depth, for the positions whose context is a candidate.

    A position's transition is its context followed by its token. ``keys`` holds the distinct
    transition hashes, and ``transition`` maps each position to an index into ``keys``, or -1. A
    level's contexts are the previous level's transitions, one position earlier.
    """

    keys: np.ndarray
    transition: np.ndarray


class _TreePaths:
    """The path from the root for every position in a block, down to the deepest counted level."""

    def __init__(self, block: pa.Table, counts: tuple[np.ndarray, ...], min_count: int):
        tokens, lengths = [], []
        for chunk in iter_text_chunks([block]):
            texts = Texts.of(chunk["text"]).lowered()
            words = texts.words()
            tokens.append(np.insert(texts.hashes(words), words.bounds[1:], _END_HASH))
            lengths.append(words.counts + 1)
        self.bounds = lengths_to_offsets(np.concatenate(lengths))
        self.training = np.repeat(block["trained_on"].to_numpy(), np.diff(self.bounds))
        self.counts, self.min_count = counts, min_count
        tokens = np.concatenate(tokens)
        self.levels = [_Level(*distinct(tokens))]
        del tokens
        while len(self.levels) < len(counts):
            self.descend()

    def descend(self) -> None:
        """Add a level whose contexts are the frequent transitions of the current deepest level."""
        unigrams = self.levels[0]
        parent_level = self.levels[-1]
        context = np.roll(parent_level.transition, 1)
        is_frequent = self.counts[len(self.levels) - 1] >= self.min_count
        is_candidate = np.append(is_frequent, False)[context]
        if parent_level is not unigrams:
            is_candidate[self.bounds[:-1]] = False
        hashes = parent_level.keys[context[is_candidate]]
        hashes = extend(hashes, unigrams.keys[unigrams.transition[is_candidate]])
        keys, inverse = distinct(hashes)
        transition = np.full(len(context), -1, np.int32)
        transition[is_candidate] = inverse
        self.levels.append(_Level(keys, transition))

    def own_counts(self, depth: int) -> np.ndarray:
        """Count each transition at ``depth`` in this block's training texts."""
        level = self.levels[depth]
        return np.bincount(
            level.transition[self.training] + 1, minlength=len(level.keys) + 1
        )[1:]

    def links(self, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return one position, the context and the parent transition of each transition at ``depth``."""
        level = self.levels[depth]
        parent_level = self.levels[depth - 1]
        position = np.empty(len(level.keys) + 1, np.int32)
        position[level.transition] = np.arange(len(level.transition), dtype=np.int32)
        position = position[:-1]
        return (
            position,
            parent_level.transition[position - 1],
            parent_level.transition[position],
        )

    def candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each depth from 1 with the indices of its candidate contexts in the previous level."""
        for depth in range(1, len(self.levels)):
            yield depth, np.flatnonzero(self.counts[depth - 1] >= self.min_count)

    def context_order(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted keys of the root and all ``candidates``, and the sort permutation."""
        keys = [
            self.levels[depth - 1].keys[indices] for depth, indices in self.candidates()
        ]
        return sort_hashes(np.concatenate([[_ROOT_KEY], *keys]))

    def states(self, sorted_states: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the root's state record, then for each depth one record per previous-level transition."""
        level_order_states = np.empty_like(sorted_states)
        level_order_states[self.context_order()[1]] = sorted_states
        yield level_order_states[0]
        start = 1
        for depth, indices in self.candidates():
            states = np.zeros(len(self.levels[depth - 1].keys), _STATE_DTYPE)
            states[indices] = level_order_states[start : start + len(indices)]
            start += len(indices)
            yield states


@dataclass(frozen=True)
class _Growth:
    """Per-block and per-shard steps. ``counts`` holds the corpus-wide counts of each level so far."""

    min_count: int
    min_divergence: float = 0.0
    train_tokens: int = 0

    def count_next_level(self, block: pa.Table, *counts: np.ndarray) -> tuple:
        """Return the transition keys of the first uncounted level and their counts in this block."""
        paths = _TreePaths(block, counts, self.min_count)
        if counts:
            paths.descend()
        return paths.levels[-1].keys, paths.own_counts(len(counts))

    def evidence(self, block: pa.Table, *counts: np.ndarray) -> np.ndarray:
        """Compute the block's partial aggregates per context: count, distinct next words, divergence."""
        paths = _TreePaths(block, counts, self.min_count)
        local_counts = paths.own_counts(0)
        sums = [
            np.array(
                [
                    [local_counts.sum()],
                    [(local_counts / np.maximum(counts[0], 1)).sum()],
                    [0.0],
                ]
            )
        ]
        for depth, indices in paths.candidates():
            local_counts = paths.own_counts(depth)
            observed = np.flatnonzero(local_counts)
            context, parent = (link[observed] for link in paths.links(depth)[1:])
            local_counts = local_counts[observed]
            global_counts = counts[depth][observed]
            if depth == 1:
                parent_occurrences = self.train_tokens
            else:
                parent_occurrences = counts[depth - 2][
                    paths.links(depth - 1)[1][parent]
                ]
            prob = (global_counts - 1) / (counts[depth - 1][context] - 1)
            parent_prob = np.maximum(counts[depth - 1][parent] - 1, 1) / (
                parent_occurrences - 1
            )
            terms = (
                local_counts,
                local_counts / global_counts,
                local_counts * np.log(0.5 + 0.5 * prob / parent_prob),
            )
            n_contexts = len(counts[depth - 1])
            sums.append(
                [np.bincount(context, term, n_contexts)[indices] for term in terms]
            )
        keys, order = paths.context_order()
        count, followers, divergence = np.hstack(sums)[:, order]
        followers = np.rint(followers / _FIXED_POINT_UNIT)
        divergence = np.rint(divergence / _FIXED_POINT_UNIT)
        return records(
            _EVIDENCE_DTYPE,
            key=keys,
            count=count,
            followers=followers,
            divergence=divergence,
        )

    def test_contexts(self, partials: np.ndarray) -> np.ndarray:
        """Merge a shard's partial aggregates and prune non-root contexts below ``min_divergence``."""
        keys, inverse = distinct(partials["key"])
        totals = (
            np.bincount(inverse, partials[name]) for name in _EVIDENCE_DTYPE.names[1:]
        )
        count, followers, divergence = totals
        followers = np.maximum(np.rint(followers * _FIXED_POINT_UNIT), count > 0)
        states = records(_STATE_DTYPE, count=count, followers=followers)
        states[
            (divergence * _FIXED_POINT_UNIT < self.min_divergence) & (keys != _ROOT_KEY)
        ] = 0
        return states[inverse]

    def score(self, block: pa.Table, *lookups: np.ndarray) -> dict:
        """Score a block by traversing the tree for each position, smoothing at every state on the path."""
        paths = _TreePaths(block, lookups[:-1], self.min_count)
        states_by_depth = paths.states(lookups[-1])
        root = next(states_by_depth)
        token_ids = paths.levels[0].transition
        probability = (paths.counts[0] + 0.5) / (
            root["count"] + 0.5 * (root["followers"] + 1)
        )
        log_probs = np.log10(probability)[token_ids]
        depths = np.zeros(len(token_ids), np.uint8)
        root_score = list_sums(log_probs, paths.bounds)
        for depth, states in enumerate(states_by_depth, 1):
            _, context, parent = paths.links(depth)
            probability = probability[parent]
            in_state = states["count"][context] > 0
            state = states[context[in_state]]
            smoothed = (
                paths.counts[depth][in_state]
                + state["followers"] * probability[in_state]
            )
            probability[in_state] = smoothed / (state["count"] + state["followers"])
            transition = paths.levels[depth].transition
            matched = np.flatnonzero(np.append(in_state, False)[transition])
            log_probs[matched], depths[matched] = (
                np.log10(probability[transition[matched]]),
                depth,
            )
        return {
            "doc_id": block["doc_id"],
            "trained_on": block["trained_on"],
            "n_tokens": np.diff(paths.bounds),
            "n_known": list_sums((paths.counts[0] > 0)[token_ids], paths.bounds),
            "train_tokens": np.full(len(block), root["count"]),
            "root_score": root_score,
            "score": list_sums(log_probs, paths.bounds),
            "mean_depth": list_sums(depths, paths.bounds) / np.diff(paths.bounds),
        }

    def list_entries(self, block: pa.Table, *lookups: np.ndarray) -> dict:
        """Return a block's states and the transitions that leave a state or lead to a candidate."""
        paths = _TreePaths(block, lookups[:-1], self.min_count)
        is_state = lookups[-1]["count"] > 0
        keys = [paths.context_order()[0][is_state]]
        values = [lookups[-1][is_state]]
        for depth, states in enumerate(paths.states(lookups[-1])):
            counts = paths.counts[depth]
            from_state = states["count"][paths.links(depth)[1]] > 0 if depth else True
            is_needed = (counts >= self.min_count) | (from_state & (counts > 0))
            keys.append(paths.levels[depth].keys[is_needed])
            values.append(
                records(_STATE_DTYPE, count=counts, followers=np.zeros_like(counts))[
                    is_needed
                ]
            )
        levels = np.arange(_STATE_LEVEL, len(paths.levels), dtype=np.int32)
        return {
            "level": np.repeat(levels, list(map(len, keys))),
            "key": np.concatenate(keys).view(np.int64),
        } | {
            name: np.concatenate([part[name] for part in values])
            for name in _STATE_DTYPE.names
        }

    def list_states(self, block: pa.Table, *lookups: np.ndarray) -> dict:
        """Return the states that occur in a block, with each context as a list of words."""
        paths = _TreePaths(block, lookups[:-1], self.min_count)
        texts = block["text"].cast(pa.large_binary()).to_pylist()
        tokens = [word for text in texts for word in (b"", *text.lower().split())]
        contexts, state_records = [], [np.empty(0, _STATE_DTYPE)]
        for depth, states in list(enumerate(paths.states(lookups[-1])))[1:]:
            position, context, _ = paths.links(depth)
            context, first_indices = np.unique(context, return_index=True)
            is_state = states["count"][context] > 0
            contexts += [
                tokens[i - depth + 1 : i + 1] for i in position[first_indices[is_state]]
            ]
            state_records.append(states[context[is_state]])
        state_records = np.concatenate(state_records)
        context_words = pa.array(contexts, pa.list_(pa.string()))
        return {"context": context_words} | {
            name: state_records[name] for name in _STATE_DTYPE.names
        }

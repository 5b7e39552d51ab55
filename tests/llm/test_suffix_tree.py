"""Tests the sharded suffix tree against an in-memory reference and a held-out unigram baseline."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from starloom.llm.jobs import language_model_scores
from starloom.llm.suffix_tree import SavedTree, SuffixTree
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    ascii_lower,
    documents,
    numbered_rows,
    edge_case_rows,
    generate_text,
    words,
)


def tokens_with_contexts(text):
    """Yield each token with its contexts, shortest first. An empty string marks start and end."""
    tokens = ["", *words(ascii_lower(text)), ""]
    for i in range(1, len(tokens)):
        yield tokens[i], [
            tuple(tokens[i - depth : i]) for depth in range(min(i, 3) + 1)
        ]


class ReferenceSuffixTree:
    def __init__(self, texts, min_count, min_divergence):
        self.next = defaultdict(Counter)
        for token, contexts in (
            pair for text in texts for pair in tokens_with_contexts(text)
        ):
            for context in contexts:
                self.next[context][token] += 1
        self.totals = {context: counts.total() for context, counts in self.next.items()}
        candidates = [c for c, total in self.totals.items() if c and total >= min_count]
        self.states = {c for c in candidates if self.divergence(c) >= min_divergence}

    def divergence(self, context):
        nats = 0
        for token, count in self.next[context].items():
            context_prob = (count - 1) / (self.totals[context] - 1)
            parent_prob = (self.next[context[1:]][token] - 1) / (
                self.totals[context[1:]] - 1
            )
            nats += count * math.log(
                0.5 + (0.5 * context_prob / parent_prob if context_prob else 0)
            )
        return nats

    def score(self, text):
        root = self.next[()]
        n_known = 0
        root_score = 0
        score = 0
        for token, contexts in tokens_with_contexts(text):
            probability = (root[token] + 0.5) / (
                self.totals[()] + 0.5 * (len(root) + 1)
            )
            n_known = n_known + (root[token] > 0)
            root_score = root_score + math.log10(probability)
            for context in filter(self.states.__contains__, contexts):
                count = self.next[context][token]
                n_distinct = len(self.next[context])
                probability = (count + n_distinct * probability) / (
                    self.totals[context] + n_distinct
                )
            score += math.log10(probability)
        return (
            len(words(text)) + 1,
            n_known,
            self.totals[()],
            round(root_score, 4),
            round(score, 4),
        )


def generate_texts(seed):
    """Generate synthetic texts in which some words depend on up to three preceding words."""
    rng = random.Random(seed)
    phrases = ["A x y b", "c x y d", "e y f", "the end"]
    return [
        "Dear all "
        + " ".join(
            rng.choice([*phrases, generate_text(rng.random(), 2)]) for _ in range(30)
        )
        for _ in range(60)
    ]


def round_scores(scores_df):
    return scores_df.selectExpr(
        "doc_id",
        "n_tokens",
        "n_known",
        "train_tokens",
        "round(root_score, 4)",
        "round(score, 4)",
    )


def test_states_and_scores_match_reference(spark):
    rows = numbered_rows(generate_texts(1)) + edge_case_rows()
    tree = SuffixTree.learn(documents(spark, rows), col("doc_id") % 4 != 0, 3, 10, 3.0)
    reference = ReferenceSuffixTree(
        [row[1] for row in rows if row[0] is not None and row[0] % 4], 10, 3.0
    )
    assert {("",), ("x",), ("e", "y"), ("a", "x", "y")} <= reference.states

    states = [
        (tuple(row.context), row["count"], row.followers)
        for row in tree.states().collect()
    ]
    assert_same_rows(
        states,
        [(c, reference.totals[c], len(reference.next[c])) for c in reference.states],
    )
    assert_same_rows(
        round_scores(tree.scores()),
        [(row[0], *reference.score(row[1])) for row in rows],
    )


def test_saved_tree_matches_reference_on_unseen_documents(spark, tmp_path):
    train_texts = generate_texts(1)
    eval_rows = numbered_rows(generate_texts(2)) + edge_case_rows()
    tree = SuffixTree.learn(
        documents(spark, numbered_rows(train_texts)), None, 3, 10, 3.0
    )
    tree.save(str(tmp_path / "tree"))
    scores_df = SavedTree.load(spark, str(tmp_path / "tree")).score(
        documents(spark, eval_rows)
    )
    reference = ReferenceSuffixTree(train_texts, 10, 3.0)
    assert_same_rows(
        round_scores(scores_df),
        [(row[0], *reference.score(row[1])) for row in eval_rows],
    )


def test_tree_saved_from_empty_input_has_empty_vocabulary(spark, tmp_path):
    SuffixTree.learn(documents(spark, [])).save(str(tmp_path / "tree"))
    tree = SavedTree.load(spark, str(tmp_path / "tree"))
    scores_df = tree.score(documents(spark, numbered_rows(["some words"])))
    assert_same_rows(round_scores(scores_df), [(0, 3, 0, 0, 0.0, 0.0)])
    assert tree.score(documents(spark, [])).collect() == []


def test_tree_outperforms_unigram_baseline_on_held_out_documents(spark, usual_dir):
    held_out = [
        row for row in language_model_scores(spark, usual_dir).collect() if row.held_out
    ]
    assert (
        0 > sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
    )


@pytest.mark.parametrize("texts", [[], ["some words", None]])
def test_empty_training_set(spark, texts):
    scores_df = SuffixTree.learn(
        documents(spark, numbered_rows(texts)), lit(False)
    ).scores()
    assert_same_rows(
        scores_df.select("n_known", "train_tokens", "score"), [(0, 0, 0.0)] * len(texts)
    )

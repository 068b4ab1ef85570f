"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The tree grows with the corpus, so it is never collected on one machine. Each block of the corpus fetches
only the counts its own tokens need, in one pass per depth, and the pruning results in a final pass;
see `blocks`. The first pass also assigns word ids, frequent words first, so that an n-gram is
shuffled as a few small integers. Words and n-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanhouse.llm.arrays import hash_words, lengths_to_offsets
from loanhouse.llm.blocks import (
    KEYS_PER_BLOCK,
    BlockStore,
    BlockRequest,
    first_occurrence_mask,
)
from loanhouse.llm.frames import document_id, sanitize_text
from loanhouse.llm.tasks import PIECE_BYTES, Batches, pieces
from loanhouse.scratch import materialize, releasing_shuffles, working_folder

# End-of-text token, which also serves as the context of the first word.
_END = np.uint64(1)
# Fixed-point scale for divergences, so that sums do not depend on aggregation order.
_UNITS_PER_NAT = 256

_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double, mean_depth double"
)


@dataclass(frozen=True)
class SuffixTreeScorer:
    """Trains a suffix tree on a subset of documents and computes every document's log probability.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended.
    The root uses add-one smoothing, with one extra count for unknown words. A context of up to
    ``max_depth`` tokens is a candidate if it occurs at least ``min_count`` times. It is retained if its
    count times the KL divergence of its next-token distribution from its suffix's reaches ``penalty``
    nats per distinct next token. The default is the BIC penalty: half the log of the training token count.

    Each token is predicted from the longest retained suffix of its history. Absolute discounting moves
    ``discount`` from each count to the next shorter retained suffix, recursively down to the root.
    """

    max_depth: int = 3
    min_count: int = 10
    penalty: float | None = None
    discount: float = 0.85
    block_tokens: int = KEYS_PER_BLOCK

    def __post_init__(self):
        if self.max_depth < 1 or self.min_count < 1 or not 0 < self.discount <= 1:
            raise ValueError(
                "Depth and count must be at least 1, and the discount above 0 and up to 1"
            )

    def score(self, docs: DataFrame, train: Column) -> DataFrame:
        """Train on the rows where ``train`` is true and return one row of scores per document.

        ``score`` is the log10 probability under the tree, and ``base_score`` under the root alone.
        ``n_known`` is how many of the document's ``n_tokens`` were seen in training, ``train_tokens``
        is the training token count, and ``mean_depth`` is the mean length of the contexts used.

        Each row is a separate document, even if it is a duplicate or has no id. Rows with a null
        ``train`` are held out. A null or empty text is just the end token, and a long text enlarges its
        block. With no training rows all scores are 0. Empty input produces an empty result. Other
        columns are dropped.
        """
        held_out = ~F.coalesce(train, F.lit(False))
        texts = docs.select(
            document_id(), held_out.alias("held_out"), sanitize_text().alias("text")
        )
        spark = docs.sparkSession
        with working_folder(spark, "blocks") as folder, releasing_shuffles(spark):
            with working_folder(spark, "word-hashes") as hashes_folder:
                blocks = BlockStore(texts, folder, self._tokenise, hashes_folder)
                request_ids = partial(_request_word_ids, blocks.shards)
                n_train, vocab_size = blocks.extend(
                    request_ids, _count_with_rank, replace_last=True
                ) or (0, 0)
            for depth in range(1, self.max_depth + 1):
                blocks.extend(partial(self._count, depth), _count_with_owner_flag)
            request_stats = partial(self._test, n_train, vocab_size)
            prune = partial(self._kinds_if_retained, n_train)
            return materialize(blocks.answer(request_stats, prune, _SCORES_SCHEMA))

    def _tokenise(self, batches: Batches) -> Iterator[tuple[int, list[pa.Table]]]:
        documents, tokens = [], []

        def flush() -> tuple[int, list[pa.Table]]:
            tables = [
                pa.Table.from_batches(documents),
                *_dictionary_encode(np.concatenate(tokens)),
            ]
            del documents[:], tokens[:]
            return len(tables[1]), tables

        for chunk in pieces(batches, min(self.block_tokens, PIECE_BYTES)):
            words, offsets = hash_words(chunk["text"])
            tokens.append(np.insert(words, offsets[1:], _END))
            documents.append(
                chunk.drop_columns("text").append_column(
                    "n_tokens", np.diff(offsets) + 1
                )
            )
            if sum(map(len, tokens)) >= self.block_tokens:
                yield flush()
        if documents:
            yield flush()

    def _count(self, depth: int, tables: list[pa.Table]) -> BlockRequest:
        """Request counts for the n-grams whose ``depth``-token context meets ``min_count``."""
        block = _Block(self.min_count, *tables)
        positions = block.counted(depth)

        def handle_replies(replies: np.ndarray, is_first: np.ndarray):
            return (
                _downcast_table(
                    marked_count=np.where(is_first, replies[:, 0], replies[:, 0] & ~1)
                ),
                [],
            )

        return BlockRequest(
            block.grams(positions, depth + 1),
            [block.trained[positions]],
            handle_replies,
        )

    def _test(
        self, n_train: int, vocab_size: int, tables: list[pa.Table]
    ) -> BlockRequest:
        """Request each context's fanout (distinct next tokens) and divergence, counting each n-gram once."""
        block = _Block(self.min_count, *tables)
        depths = range(1, self.max_depth + 1)
        candidates = [
            np.flatnonzero(block.support(depth) >= self.min_count) for depth in depths
        ]
        *starts, size = lengths_to_offsets(list(map(len, candidates)))
        keys = np.zeros((self.max_depth, size), np.uint64)
        owner_flags = np.zeros(size, bool)
        gains = np.zeros(size)
        for depth, positions, start in zip(depths, candidates, starts):
            is_owner = block.speaks[depth][positions]
            span = slice(start, start + len(positions))
            owners = positions[is_owner]
            counts = block.counts[depth][owners].astype(np.int64)
            probs = counts / block.support(depth)[owners]
            suffix_probs = block.counts[depth - 1][owners] / (
                block.support(depth - 1)[owners] if depth > 1 else n_train
            )
            gain = np.rint(_UNITS_PER_NAT * counts * np.log(probs / suffix_probs))
            keys[:depth, span], owner_flags[span], gains[span][is_owner] = (
                block.grams(positions - 1, depth),
                is_owner,
                gain,
            )
        return BlockRequest(
            keys,
            [owner_flags, gains],
            partial(self._scores, n_train, vocab_size, block, candidates),
        )

    def _kinds_if_retained(
        self, n_train: int, totals: np.ndarray, asked: np.ndarray
    ) -> np.ndarray:
        """Return the number of distinct next tokens for each requested context, or 0 if it is pruned."""
        penalty = (
            math.log(max(n_train, 1)) / 2 if self.penalty is None else self.penalty
        )
        fanout, gain = totals.T
        return np.where(gain >= penalty * _UNITS_PER_NAT * fanout, fanout, 0)[asked]

    def _scores(
        self,
        n_train: int,
        vocab_size: int,
        block: _Block,
        candidates: list,
        replies: np.ndarray,
        _,
    ):
        base_probs = (block.counts[0] + 1) / (n_train + vocab_size + 1)
        probs = base_probs.copy()
        depths = np.zeros(len(base_probs), np.int64)
        fanout_by_depth = np.split(
            replies[:, 0], lengths_to_offsets(list(map(len, candidates)))[1:-1]
        )
        for depth, (pos, fanout) in enumerate(zip(candidates, fanout_by_depth), 1):
            pos = pos[fanout > 0]
            backoff_mass = self.discount * fanout[fanout > 0]
            discounted = np.maximum(block.counts[depth][pos] - float(self.discount), 0)
            probs[pos], depths[pos] = (
                discounted + backoff_mass * probs[pos]
            ) / block.support(depth)[pos], depth

        def sum_by_document(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, block.offsets[:-1])

        lengths = np.diff(block.offsets)
        return (
            *(
                block.documents[name].combine_chunks()
                for name in ("doc_id", "held_out")
            ),
            lengths,
            sum_by_document(block.counts[0] > 0),
            np.full(len(lengths), n_train),
            sum_by_document(np.log10(base_probs)),
            sum_by_document(np.log10(probs)),
            sum_by_document(depths) / lengths,
        )


def _dictionary_encode(hashes: np.ndarray) -> tuple[pa.Table, pa.Table]:
    """Return a block's encoded tokens and its vocabulary, sorted by descending frequency.

    A token is encoded as its vocabulary row plus one. Words that occur once come last in the vocabulary,
    in text order, so their rows can be inferred and they are encoded as 0.
    """
    encoded = pa.array(hashes).dictionary_encode()
    codes = encoded.indices.to_numpy()
    counts = np.bincount(codes)
    ranks = _ranks(counts)
    words = np.empty(len(counts), np.uint64)
    words[ranks] = encoded.dictionary.to_numpy()
    return _downcast_table(
        word=np.where(counts > 1, ranks + 1, 0).take(codes)
    ), pa.table({"hash": words})


def _vocabulary_rows(tokens: pa.Table) -> np.ndarray:
    rows = tokens["word"].to_numpy().astype(np.int64) - 1
    singletons = np.flatnonzero(rows < 0)
    rows[singletons] = rows.max() + 1 + np.arange(len(singletons))
    return rows


def _request_word_ids(shards: int, tables: list[pa.Table]) -> BlockRequest:
    """Request each word's count and a 1-based id that is consistent across blocks."""
    documents, tokens, vocabulary = tables
    hashes = vocabulary["hash"].to_numpy()
    counts = np.bincount(
        _vocabulary_rows(tokens)[_training_mask(documents)], minlength=len(hashes)
    )

    def handle_replies(replies: np.ndarray, _):
        marked_counts, ranks = replies.T
        word_ids = 1 + ranks * shards + (hashes % shards).astype(np.int64)
        return _downcast_table(number=word_ids, marked_count=marked_counts), [
            counts.sum(),
            (marked_counts & 1).sum(),
        ]

    return BlockRequest(hashes, [counts], handle_replies)


def _count_with_owner_flag(totals: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Return ``2 * count + flag``, where the flag marks the one block that owns each training n-gram."""
    counts = totals[:, 0].take(asked)
    return 2 * counts + (first_occurrence_mask(asked) & (counts > 0))


def _count_with_rank(totals: np.ndarray, asked: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [_count_with_owner_flag(totals, asked), _ranks(totals[:, 0]).take(asked)]
    )


def _ranks(counts: np.ndarray) -> np.ndarray:
    ranks = np.empty(len(counts), np.int64)
    ranks[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    return ranks


def _training_mask(documents: pa.Table) -> np.ndarray:
    return np.repeat(
        ~documents["held_out"].to_numpy(), documents["n_tokens"].to_numpy()
    )


def _downcast_table(**columns: np.ndarray) -> pa.Table:
    downcast = [
        values.astype(np.min_scalar_type(values.max(initial=0)))
        for values in columns.values()
    ]
    return pa.table(downcast, names=list(columns))


class _Block:
    """The concatenated tokens of whole documents, with per-token statistics from earlier passes.

    ``counts[depth]`` is how often each token follows its context of that depth in the training data.
    ``speaks[depth]`` flags one position in the whole corpus as the owner of each such n-gram.
    """

    def __init__(
        self,
        min_count: int,
        documents: pa.Table,
        tokens: pa.Table,
        words: pa.Table,
        *count_tables: pa.Table,
    ):
        rows = _vocabulary_rows(tokens)
        self.min_count = min_count
        self.documents = documents
        self.tokens = words["number"].to_numpy().astype(np.uint64).take(rows)
        self.offsets = lengths_to_offsets(documents["n_tokens"].to_numpy())
        self.trained = _training_mask(documents)
        self.counts, self.speaks = [], []
        self._add_depth(words["marked_count"].to_numpy().take(rows))
        for depth, count_table in enumerate(count_tables, 1):
            stored_counts = count_table["marked_count"].to_numpy()
            marked_counts = np.zeros(len(rows), stored_counts.dtype)
            marked_counts[self.counted(depth)] = stored_counts
            self._add_depth(marked_counts)

    def _add_depth(self, marked_counts: np.ndarray) -> None:
        self.counts.append(marked_counts >> 1)
        self.speaks.append((marked_counts & 1).astype(bool))

    def counted(self, depth: int) -> np.ndarray:
        """Return the positions to count: those whose ``depth``-token context meets ``min_count``.

        Tokens that never follow the shorter context are skipped, as they cannot follow the longer one.
        """
        return np.flatnonzero(
            (self.support(depth) >= self.min_count) & (self.counts[depth - 1] > 0)
        )

    def grams(self, positions: np.ndarray, length: int) -> np.ndarray:
        """Return the n-grams of ``length`` tokens ending at ``positions``, one per column, last token first."""
        return np.stack(
            [self.tokens.take(positions - lag, mode="wrap") for lag in range(length)]
        )

    def support(self, depth: int) -> np.ndarray:
        """Return the count of each token's ``depth``-token context. Contexts never span documents."""
        support = np.roll(self.counts[depth - 1], 1)
        if depth > 1:
            support[self.offsets[:-1]] = 0
        return support

"""Document scoring with a hierarchical Pitman-Yor language model trained on the whole corpus.

The model is fully distributed. Documents are tokenised once into blocks, which get the global
counts of their bigrams through ``tallies``. Each bigram is assigned to one block, which resamples
its table count in every Gibbs sweep; only per-word sums are exchanged between sweeps. A final pass
averages each token's predictive probability over the sweeps after burn-in.

Reused DataFrames are materialized and bucketed by block or pool, so a sweep shuffles only the data
it updates: the partial counts sent to the pools and the totals sent back to the blocks.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rosterflow.llm.pitman_yor import BigramCounts, PitmanYor, SeatingStats
from rosterflow.llm.tallies import (
    TALLY_SCHEMA,
    Exchange,
    compute_grand_totals,
    pack_uints,
    attach_updated_counts,
    unpack,
)
from rosterflow.llm.token_blocks import (
    BLOCK_BYTES,
    TokenBlock,
    map_blocks,
    map_blocks_with_totals,
    token_blocks,
)
from rosterflow.sources.files import HadoopFileSystem
from rosterflow.workspace import repartition_by_bucket, materialize, new_scratch_path

_ASSIGNED_PAIRS_SCHEMA = "block long, words binary, orders binary, settled binary"


def score_documents(
    docs: DataFrame,
    learn: Column,
    model: PitmanYor = PitmanYor(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents where ``learn`` is true and score every row.

    Text is split on ASCII whitespace, A-Z are lowercased and an end token is appended, so a null or
    empty text has one token. Duplicate rows are each trained on and scored, and other columns are
    ignored. If the training set is empty, all scores are 0. Returns ``doc_id`` and:

    - ``learned``: whether the row was used for training;
    - ``n_tokens``, ``n_known``: the number of tokens, and how many of them were seen in training;
    - ``train_tokens``: the total number of training tokens;
    - ``unigram_score``: the log10 probability under an add-one smoothed unigram model;
    - ``score``, ``perplexity``: the log10 probability and perplexity under the Pitman-Yor model.
    """
    blocks = token_blocks(docs, learn, block_bytes)
    sizes = blocks.agg(count("*"), F.sum("n_tokens"), F.sum("n_words")).first()
    cores = docs.sparkSession.sparkContext.defaultParallelism
    pair_exchange, word_exchange = (
        Exchange.sized(sizes[0], n_keys or 0, cores) for n_keys in sizes[1:]
    )
    partial_counts = map_blocks(
        blocks, partial(_count_pairs, pair_exchange), TALLY_SCHEMA
    )
    pair_counts = _repartition_and_materialize(
        pair_exchange.add_up(partial_counts), "block", "pair-counts"
    )
    assigned_pairs = map_blocks_with_totals(
        blocks, [pair_counts], _build_assigned_pair_counts, _ASSIGNED_PAIRS_SCHEMA
    )
    seatings, global_stats = _run_gibbs_chain(assigned_pairs, model, word_exchange)
    scores = map_blocks_with_totals(
        blocks,
        [pair_counts, *seatings],
        partial(_score_block, model, global_stats),
        f"doc_id {dict(docs.dtypes)['doc_id']}, learned boolean, n_tokens long, n_known long,"
        " train_tokens long, unigram_score double, score double",
    )
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _run_gibbs_chain(
    hosted: DataFrame, model: PitmanYor, exchange: Exchange
) -> tuple[list[DataFrame], list[SeatingStats]]:
    """Return per-block word statistics and global totals for each sweep from the end of burn-in."""
    scratch_dir = new_scratch_path(hosted.sparkSession, "gibbs-chain")
    fs = HadoopFileSystem(hosted.sparkSession, scratch_dir)
    hosted = materialize(
        hosted, "hosted-orders", f"{scratch_dir}/hosted", bucket_by="block"
    )
    last_sweep = model.burn_in + model.samples
    seatings = []
    global_stats = []
    for sweep in range(last_sweep + 1):
        prev_stats = global_stats[-1] if global_stats else None
        resample = partial(
            _resample_block, model, sweep, prev_stats, exchange, sweep == last_sweep
        )
        if sweep == 0:
            initial_counts = map_blocks(hosted, resample, TALLY_SCHEMA)
            counts = word_counts = _repartition_and_materialize(
                initial_counts, "pool", "word-tallies", f"{scratch_dir}/words"
            )
        else:
            counts = attach_updated_counts(
                word_counts,
                map_blocks_with_totals(hosted, seatings[-1:], resample, TALLY_SCHEMA),
            )
        seating = exchange.add_up(
            counts, partial(_resample_parent, model, sweep, prev_stats)
        )
        seatings.append(
            _repartition_and_materialize(
                seating, "block", "seating", f"{scratch_dir}/{sweep}"
            )
        )
        global_stats.append(
            SeatingStats(*compute_grand_totals(seatings[-1], len(SeatingStats._fields)))
        )
        if 0 < sweep <= model.burn_in:
            fs.remove(f"{scratch_dir}/{sweep - 1}")
    fs.remove(f"{scratch_dir}/hosted")
    fs.remove(f"{scratch_dir}/words")
    return seatings[model.burn_in :], global_stats[model.burn_in :]


def _repartition_and_materialize(
    df: DataFrame, bucket_col: str, name: str, location: str | None = None
) -> DataFrame:
    """Shuffle once on ``bucket_col`` (block or pool) and materialize with the same bucketing."""
    return materialize(
        repartition_by_bucket(df, bucket_col), name, location, bucket_by=bucket_col
    )


def _count_pairs(exchange: Exchange, stored: pa.Table) -> pa.Table:
    block = TokenBlock(stored)
    counts = np.bincount(block.pair_of, block.training)
    return exchange.tally(block.number, block.pairs, counts[None])


def _build_assigned_pair_counts(stored: pa.Table, pairs: np.ndarray) -> pa.Table:
    """Pack the counts of the bigrams assigned to this block.

    Most bigrams occur once and so always have one table. They need no resampling and are stored
    only as per-word sums in ``settled``.
    """
    block, (customers, is_assigned) = TokenBlock(stored), pairs
    bigrams = BigramCounts(
        block.words, block.context, block.dish, customers * is_assigned
    )
    token_counts = np.bincount(block.word_of, block.training, len(block.words))
    return pa.table(
        {
            "block": [block.number],
            "words": [pack_uints(block.words)],
            "orders": [
                pack_uints([column[bigrams.customers > 1] for column in bigrams[1:]])
            ],
            "settled": [
                pack_uints(
                    [
                        *_count_tables_per_word(bigrams, bigrams.customers == 1),
                        token_counts,
                    ]
                )
            ],
        }
    )


def _resample_block(
    model: PitmanYor,
    sweep: int,
    overall: SeatingStats | None,
    exchange: Exchange,
    with_tokens: bool,
    hosted: pa.Table,
    last: np.ndarray | None = None,
) -> pa.Table:
    """Resample the table counts of a block's bigrams; the first sweep initialises each to one.

    Token counts are only needed for scoring, so they are zeroed unless ``with_tokens`` is set.
    """
    words, repeated_pairs, fixed_counts = (
        unpack(hosted[name][0].as_py()) for name in ("words", "orders", "settled")
    )
    bigrams = BigramCounts(words, *repeated_pairs.view(np.int64).reshape(3, -1))
    if overall:
        tables = model.tables(sweep, bigrams, SeatingStats(*last[:-1]), overall)
    else:
        tables = np.ones_like(bigrams.customers)
    *singleton_tables, token_counts = fixed_counts.reshape(3, -1)
    counts = np.vstack(
        [
            _count_tables_per_word(bigrams, tables) + singleton_tables,
            token_counts * with_tokens,
        ]
    )
    return exchange.tally(hosted["block"][0].as_py(), words, counts)


def _resample_parent(
    model: PitmanYor,
    sweep: int,
    overall: SeatingStats | None,
    words: np.ndarray,
    totals: np.ndarray,
) -> list[np.ndarray]:
    """Resample the parent's table counts from the new child tables and flag in-vocabulary words."""
    _, customers, _ = totals
    in_vocab = customers > 0
    return [
        model.parent_tables(sweep, words, customers, overall) if overall else in_vocab,
        in_vocab,
    ]


def _count_tables_per_word(bigrams: BigramCounts, tables: np.ndarray) -> np.ndarray:
    """Sum table counts by context word (first row) and by predicted word (second row)."""
    word_indices = bigrams.context, bigrams.dish
    return np.array(
        [np.bincount(indices, tables, len(bigrams.words)) for indices in word_indices],
        float,
    )


def _score_block(
    model: PitmanYor,
    overall: list[SeatingStats],
    stored: pa.Table,
    pairs: np.ndarray,
    *kept: np.ndarray,
) -> pa.Table:
    block = TokenBlock(stored)
    seatings = [SeatingStats(*seating[:-1]) for seating in kept]
    bigrams = BigramCounts(block.words, block.context, block.dish, pairs[0])
    bigram_log_probs = np.log10(model.predictive(bigrams, seatings, overall))
    word_stats = seatings[-1]
    corpus_stats = overall[-1]
    unigram_log_probs = np.log10(
        (word_stats.tokens + 1) / (corpus_stats.tokens + corpus_stats.known + 1)
    )
    return pa.table(
        {
            "doc_id": block.ids,
            "learned": block.learned,
            "n_tokens": block.lengths,
            "n_known": block.per_document(word_stats.known[block.word_of]),
            "train_tokens": np.full(len(block.ids), corpus_stats.tokens),
            "unigram_score": block.per_document(unigram_log_probs[block.word_of]),
            "score": block.per_document(bigram_log_probs[block.pair_of]),
        }
    )

"""Store a corpus as token blocks of a few megabytes, with words and bigrams as 64-bit hashes."""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id

from rosterflow.llm.arrays import (
    factorize_hashes,
    combine_hashes,
    sizes_to_offsets,
    slice_by_size,
    split_words,
)
from rosterflow.llm.columns import null_to_empty
from rosterflow.llm.tallies import block_totals, pack_uints, unpack
from rosterflow.workspace import materialize

BLOCK_BYTES = 6 << 20

_END_TOKEN = np.uint64(0)


class TokenBlock:
    """A decoded block: sorted distinct ``words`` and ``pairs``, and each token's index into both.

    A pair is a bigram of a token (``dish``) and the preceding token (``context``). Every document
    ends with an end token, which also serves as the context of a document's first word.
    """

    def __init__(self, block_table: pa.Table):
        self.number = block_table["block"][0].as_py()
        self.ids = block_table["ids"][0].values
        self.learned = block_table["learned"][0].values
        self.lengths = block_table["lengths"][0].values.to_numpy()
        self.training = np.repeat(
            self.learned.to_numpy(zero_copy_only=False), self.lengths
        )

        self.words, _, word_ranks = factorize_hashes(
            unpack(block_table["words"][0].as_py())
        )
        self.word_of = word_ranks[
            unpack(block_table["codes"][0].as_py()).view(np.int64)
        ]
        prev_word_ids = np.roll(self.word_of, 1)
        bigram_hashes = hash_bigrams(self.words, prev_word_ids, self.word_of)
        self.pairs, pair_positions, self.pair_of = factorize_hashes(bigram_hashes)
        self.context, self.dish = (
            prev_word_ids[pair_positions],
            self.word_of[pair_positions],
        )

    def per_document(self, token_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(token_values, sizes_to_offsets(self.lengths)[:-1])


def hash_bigrams(
    word_hashes: np.ndarray, context_ids: np.ndarray, word_ids: np.ndarray
) -> np.ndarray:
    return combine_hashes(word_hashes)[context_ids] + word_hashes[word_ids]


def token_blocks(
    docs: DataFrame, is_training: Column, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize whole documents into blocks, materialized so that block IDs are stable.

    Blocks are bucketed by ID, so joining them with their totals never shuffles the blocks.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch["text"]), block_bytes
            ):
                yield _encode_block(batch[row_slice])

    texts = docs.select(
        "doc_id", null_to_empty("text"), coalesce(is_training, lit(False))
    )
    blocks = texts.toDF("doc_id", "text", "learned").mapInArrow(
        tokenize,
        f"ids array<{dict(docs.dtypes)['doc_id']}>, learned array<boolean>, lengths array<long>,"
        " n_tokens long, n_words long, words binary, codes binary",
    )
    blocks_with_ids = blocks.withColumn("block", monotonically_increasing_id())
    return materialize(blocks_with_ids, "token-blocks", bucket_by="block")


def map_blocks(
    blocks: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each block without a shuffle."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield from func(pa.table(batch[row : row + 1])).to_batches()

    return blocks.mapInArrow(process_batches, schema)


def map_blocks_with_totals(
    blocks: DataFrame,
    totals_dfs: list[DataFrame],
    func: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block and its totals from each DataFrame in ``totals_dfs``."""
    source_ids = range(len(totals_dfs))

    def process_block(block_table: pa.Table, totals_table: pa.Table) -> pa.Table:
        per_source = (
            totals_table.filter(pc.equal(totals_table["source"], i)) for i in source_ids
        )
        return func(block_table, *map(block_totals, per_source))

    # Renaming drops each table's qualifier, which would stop Spark preserving the union's buckets.
    tagged_dfs = [
        totals_dfs[i].withColumnRenamed("block", "to").withColumn("source", lit(i))
        for i in source_ids
    ]
    all_totals = reduce(DataFrame.unionByName, tagged_dfs)
    return (
        blocks.groupBy("block")
        .cogroup(all_totals.groupBy("to"))
        .applyInArrow(process_block, schema)
    )


def _encode_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(pc.ascii_lower(docs["text"]))
    codes = np.insert(words.codes, np.cumsum(words.per_text), len(words.vocabulary))
    as_list = partial(pa.ListArray.from_arrays, [0, len(docs)])
    return pa.record_batch(
        {
            "ids": as_list(docs["doc_id"]),
            "learned": as_list(docs["learned"]),
            "lengths": as_list(words.per_text + 1),
            "n_tokens": [len(codes)],
            "n_words": [len(words.vocabulary)],
            "words": [pack_uints(np.append(words.hashes(), _END_TOKEN))],
            "codes": [pack_uints(codes)],
        }
    )

"""Distributed node id assignment for a trie that is too large for one machine.

In sorted order, the words under a node are contiguous, and each word adds one node per character
after its common prefix with the previous word. Blocks of sorted words can therefore be assigned
ids independently. A node that spans two blocks is a prefix of the later block's first word. These
boundary words, one per block, form a small trie whose node ids are shared by all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from os.path import commonprefix

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from coterie.llm.tasks import ColumnArrays, map_groups
from coterie.plans.scratch import save
from coterie.plans.sizing import partitions_for

ROOT = 0
# The high bits of a node id or word rank identify its block.
BLOCK_BITS = 32


def assign_node_ids(words: DataFrame, letters: int) -> DataFrame:
    """Assign trie node ids for a ``word`` column of unique values totalling ``letters`` characters.

    Returns the columns of ``words``, each word's ``rank``, which increases in code-point order, and
    its ``path``: the node ids of its prefixes, starting with the empty prefix. Two prefixes share a
    node if and only if they are equal. A path may be truncated once no other word shares it.
    """
    spark = words.sparkSession
    partitioned = words.repartitionByRange(partitions_for(spark, letters), "word")
    blocks = save(partitioned.withColumn("block", spark_partition_id()), "blocks").rows
    first_words = sorted(blocks.groupBy("block").agg(F.min("word")).collect())
    shared_paths = list(
        zip(first_words, _iter_paths([word for _, word in first_words], ROOT + 1))
    )
    borders = {
        block: [(word, path) for (_, word), path in shared_paths[i : i + 2]]
        for i, (block, _) in enumerate(first_words)
    }
    schema = f"{words.schema.toDDL()}, rank bigint, path array<bigint>"
    assign_ids = partial(_assign_block_node_ids, spark.sparkContext.broadcast(borders))
    return map_groups([blocks], ["block"], schema, assign_ids)


def _iter_paths(words: list[str], next_id: int) -> Iterator[list[int]]:
    """Yield the full path of each sorted word, assigning new node ids starting at ``next_id``."""
    path = [ROOT]
    for word, prefix_len in zip(words, _common_prefix_lengths(["", *words])):
        new_ids = range(next_id, next_id + len(word) - prefix_len)
        path = [*path[: prefix_len + 1], *new_ids]
        next_id = new_ids.stop
        yield path


def _common_prefix_lengths(words: list[str]) -> list[int]:
    return [len(commonprefix(pair)) for pair in pairwise(words)]


def _assign_block_node_ids(
    borders: Broadcast, rows: pa.Table
) -> Iterator[ColumnArrays]:
    rows = rows.sort_by("word")
    block = rows["block"][0].as_py()
    words = rows["word"].to_pylist()
    base_id = block + 1 << BLOCK_BITS
    shared_paths = borders.value[block]
    shared_depths = map(max, pairwise(_common_prefix_lengths(["", *words, ""])))
    paths = []
    for word, local_path, depth in zip(
        words, _iter_paths(words, base_id), shared_depths
    ):
        path = local_path[: depth + 1]
        for boundary_word, nodes in shared_paths:
            if word[:1] == boundary_word[:1]:
                num_shared = len(commonprefix((word, boundary_word))) + 1
                path[:num_shared] = nodes[:num_shared]
        paths.append(path)
    input_cols = [
        column.combine_chunks() for column in rows.drop_columns("block").columns
    ]
    yield *input_cols, list(range(base_id, base_id + len(words))), paths

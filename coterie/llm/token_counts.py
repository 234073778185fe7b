"""Exact token counts without tokenizing.

Each text is split into chunks, and all chunks in a batch run through the tokenizer's transducer in
parallel. Each chunk yields a mapping from its entry state to its exit state and token count. These
mappings compose, so a parallel scan sums the counts for a text of any length in a logarithmic
number of steps (Mytkowicz, Musuvathi and Schulte, "Data-parallel finite-state machines", 2014).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from coterie.llm.arrays import counts_to_offsets
from coterie.llm.merges import MergeRules
from coterie.llm.tasks import ColumnArrays, annotate
from coterie.llm.transducer import END_OF_TEXT, START_STATE, Transducer
from coterie.llm.vocabulary import SPACE_MARK, Vocabulary

CHUNK_BYTES = 256
# In a run of one repeated character, different entry states never converge. A newly seen state is
# therefore evaluated speculatively on this many chunks instead of propagating one chunk at a time.
LOOKAHEAD_CHUNKS = 64


def count_tokens(
    docs: DataFrame, model_path: str | None = None, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns plus ``n_bytes`` and ``n_tokens`` for each row's ``text``.

    ``n_tokens`` is the length of the SentencePiece encoding without BOS and EOS tokens; see
    :meth:`Vocabulary.load` for the model. A null or empty text has 0 bytes and 0 tokens, and long
    texts are never truncated. Rows are independent, so duplicate rows and null ids are preserved
    and empty input gives empty output. Other columns are ignored. No shuffle is required.
    """
    rules = MergeRules(Vocabulary.load(model_path).ranks)
    # Workers cache broadcast values between tasks, so compiled transitions are reused.
    transducer = docs.sparkSession.sparkContext.broadcast(Transducer(rules))

    def compute_counts(texts: pa.Array) -> ColumnArrays:
        return pc.binary_length(texts), count_in_chunks(transducer.value, texts)

    return annotate(docs, keep, "n_bytes bigint, n_tokens bigint", compute_counts)


def count_in_chunks(
    transducer: Transducer, texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> np.ndarray:
    """Return the number of tokens in each of ``texts``."""
    transducer.trim()
    padded = [
        _encode_and_pad(text, chunk_bytes)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    chunks = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, chunk_bytes)
    offsets = counts_to_offsets(
        np.array([len(text) // chunk_bytes for text in padded], np.int64)
    )
    successors, counts = _compute_chunk_transitions(
        transducer, chunks, set(offsets.tolist())
    )
    # Pointer jumping: each pass composes every mapping with its successor, doubling its range.
    while len(active := np.flatnonzero(successors >= 0)):
        counts[active] += counts[successors[active]]
        successors[active] = successors[successors[active]]
    return counts[offsets[:-1]]


def _encode_and_pad(text: bytes, chunk_bytes: int) -> bytes:
    encoded = text and b" " + text.replace(SPACE_MARK.encode(), b" ")
    return encoded + bytes([END_OF_TEXT]) * (chunk_bytes - len(encoded) % chunk_bytes)


def _compute_chunk_transitions(
    transducer: Transducer, chunks: np.ndarray, text_starts: set[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Evaluate each chunk from the start state and from every exit state of the previous chunk.

    For each ``(chunk, state)`` entry, return the index of its successor (-1 at the end of a text)
    and its token count. Entries for the start state come first, in chunk order.
    """
    entry_ids: dict[tuple[int, int], int] = {}
    targets: list[tuple[int, int] | None] = []
    counts = []
    pending = [(chunk, START_STATE) for chunk in range(len(chunks))]
    while pending:
        entry_ids |= {
            entry: entry_id for entry_id, entry in enumerate(pending, len(entry_ids))
        }
        chunk_indices, states = np.array(pending).T
        exit_states, emitted = transducer.run(chunks[chunk_indices], states)
        counts.append(emitted)
        next_entries = zip((chunk_indices + 1).tolist(), exit_states.tolist())
        next_entries = [
            None if entry[0] in text_starts else entry for entry in next_entries
        ]
        targets += next_entries
        unseen = {entry for entry in next_entries if entry and entry not in entry_ids}
        lookahead = 1 if len(counts) <= 2 else LOOKAHEAD_CHUNKS
        candidates = {
            (chunk + i, state) for chunk, state in unseen for i in range(lookahead)
        }
        pending = [e for e in candidates if e[0] < len(chunks) and e not in entry_ids]
    successors = np.array([entry_ids.get(target, -1) for target in targets])
    return successors, np.concatenate(counts).astype(np.int64)

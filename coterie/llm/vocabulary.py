"""Load and validate the vocabulary of a SentencePiece model."""

from __future__ import annotations

import os
from dataclasses import dataclass

import pyarrow as pa
import sentencepiece

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
UNKNOWN_SURFACE = " ⁇ ".encode()
# Every normalisation that SentencePiece supports changes this text.
NORMALISATION_PROBE = " Ａ  a\t"


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary with byte fallback and no normalisation other than adding a leading space.

    Attributes:
        surfaces: The decoded bytes of each id; empty for control symbols.
        pieces: The id of each regular piece, keyed by its text with literal spaces.
        ranks: The merge priority of each regular piece; the lowest merges first, and ties can occur.
        byte_ids: The fallback id for each byte value.
        unknown_id: The id of the unknown piece.
    """

    surfaces: pa.Array
    pieces: dict[str, int]
    ranks: dict[str, int]
    byte_ids: tuple[int, ...]
    unknown_id: int

    @classmethod
    def load(cls, model_path: str | None = None) -> Vocabulary:
        """Load a model file, by default ``piece_bpe_32k.model`` in the ``TOKENIZER_DIR`` directory.

        Only the calling process needs the file. User-defined symbols are treated as regular pieces.
        """
        model_path = model_path or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_MODEL
        )
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        byte_ids = tuple(model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256))
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = list(range(len(model)))
        regular_ids = [
            i
            for i, *flags in zip(ids, *(f(ids) for f in special_checks))
            if not any(flags)
        ]
        pieces = [
            piece.replace(SPACE_MARK, " ") for piece in model.id_to_piece(regular_ids)
        ]
        scores = model.get_score(regular_ids)

        expected_probe = f" {NORMALISATION_PROBE}".replace(" ", SPACE_MARK)
        error_checks = {
            "is not a byte-pair model": not all(score.is_integer() for score in scores),
            "has no byte fallback": model.unk_id() in byte_ids,
            "normalises its input": model.normalize(NORMALISATION_PROBE)
            != expected_probe,
            "has pieces that span words": any(
                " " in piece.lstrip(" ") for piece in pieces
            ),
        }
        if errors := [message for message, failed in error_checks.items() if failed]:
            raise ValueError(f"{model_path} {' and '.join(errors)}")

        surfaces = {i: piece.encode() for i, piece in zip(regular_ids, pieces)}
        surfaces |= {i: bytes([byte]) for byte, i in enumerate(byte_ids)}
        surfaces[model.unk_id()] = UNKNOWN_SURFACE
        score_ranks = {
            score: rank for rank, score in enumerate(sorted(set(scores), reverse=True))
        }
        return cls(
            surfaces=pa.array([surfaces.get(i, b"") for i in ids], pa.large_binary()),
            pieces=dict(zip(pieces, regular_ids)),
            ranks={piece: score_ranks[score] for piece, score in zip(pieces, scores)},
            byte_ids=byte_ids,
            unknown_id=model.unk_id(),
        )

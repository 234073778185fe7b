"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Reporting operators return one row
per input row; filtering and mixing operators preserve the input schema. See ``README.md`` in this
directory for usage.
"""

from coterie.llm.alignment import align_tokens, token_groups
from coterie.llm.contamination import drop_contaminated, find_contamination
from coterie.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from coterie.llm.fingerprints import (
    compare_texts,
    fingerprint,
    fingerprint_documents,
    likeness,
)
from coterie.llm.language_model import LanguageModel, fit_language_model, score_texts
from coterie.llm.link_index import LinkIndex, index_links
from coterie.llm.mixing import Mix, mix_sources, plan_mix
from coterie.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicates,
)
from coterie.llm.personal_data import (
    Tagger,
    find_personal_data,
    fit_tagger,
    planted_examples,
)
from coterie.llm.repeats import remove_repeats
from coterie.llm.rows import number_copies
from coterie.llm.segmentations import decode_pieces, sample_segmentations
from coterie.llm.spelling import group_spellings, word_occurrences
from coterie.llm.succession import with_next_text
from coterie.llm.token_counts import count_tokens
from coterie.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity, score_toxicity

__all__ = [
    "LanguageModel",
    "LinkIndex",
    "Mix",
    "Similarity",
    "Tagger",
    "ToxicityModel",
    "align_tokens",
    "compare_texts",
    "count_tokens",
    "decode_pieces",
    "drop_contaminated",
    "drop_exact_duplicates",
    "drop_near_duplicates",
    "drop_toxic",
    "find_contamination",
    "find_exact_duplicates",
    "find_near_duplicates",
    "find_personal_data",
    "fingerprint",
    "fingerprint_documents",
    "fit_language_model",
    "fit_tagger",
    "fit_toxicity",
    "group_spellings",
    "index_links",
    "likeness",
    "mix_sources",
    "number_copies",
    "plan_mix",
    "planted_examples",
    "remove_repeats",
    "sample_segmentations",
    "score_texts",
    "score_toxicity",
    "token_groups",
    "with_next_text",
    "word_occurrences",
]

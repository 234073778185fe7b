"""Word-level features for the PII tagger: word class and document frequency."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from coterie.llm.arrays import offsets_to_row_indices
from coterie.llm.tasks import count_keys, sanitize_text
from coterie.llm.words import ALPHANUMERIC_TABLE, split_words
from coterie.plans.scratch import save, temporary_tables

# Cue words that may precede PII, grouped by category.
CUES = {
    "title": "mr mrs ms miss dr prof dear herr frau madame monsieur señor señora".split(),
    "role": "name author patient customer signed contact nom nombre".split(),
    "password": "password passphrase passwd passwort apikey".split(),
    "key": "secret token key pin".split(),
    "identifier": "phone tel fax mobile ssn iban passport account".split(),
}
COPULAS = "is ist est es".split()
# Common given names that are not also ordinary English words.
GIVEN_NAMES = """
    ahmed alexander alice amanda ana andrea andreas andrew angela anna anne anthony antonio barbara
    brian carlos carmen catherine charles christine christopher claire claudia daniel david edward
    elena elizabeth emily emma eric fatima francisco george hans helen ibrahim isabel ivan jacques
    james jane javier jean jennifer jessica john jorge jose josé joseph juan julia jürgen karen
    kevin klaus laura linda lisa luis manuel margaret maria marie maría mary matthew michael michel
    miguel mohammed monika nancy nicolas olga patricia paul pedro peter philippe pierre priya rahul
    richard robert sabine sandra sarah sofia sophie stefan stephen steven susan thomas william
""".split()
# English articles, pronouns, prepositions, conjunctions, auxiliaries and adverbs, plus the most
# frequent ones in German, French and Spanish.
FUNCTION_WORDS = """
    a about after all already also always an and any are as at be because been before being both but
    by can could did do does each either for from had has have he her here his how i if in into it
    its just may more most must my never no none not now of on once one only or other our out over
    same she should so some still such than that the their them then there these they this those to
    too under up very was we were what when where which while who will with without would you your
    aber auch auf das dem den der die ein eine für im mit nicht sich sie und von zu
    au avec ce dans de des du elle en et il la le les ne pas pour que qui sur un une
    al como con del el las lo los para por se su una y
""".split()
WORD_CLASSES = {
    **CUES,
    "given": GIVEN_NAMES,
    "copula": COPULAS,
    "function": FUNCTION_WORDS,
}
# Class ids start at 1. Classes up to and including given names are cues; the rest contain no PII.
LAST_CUE_CLASS = len(CUES) + 1

# Lower bounds of the frequency bands, as fractions of the sum of all document frequencies.
FREQUENCY_BAND_THRESHOLDS = (1e-6, 1e-5, 1e-4)
# Words that occur in fewer documents than this are rare, regardless of corpus size.
MIN_DOC_FREQUENCY = 3


@dataclass(frozen=True)
class WordFrequencies:
    """Hashes and frequency bands of common words. The lowest threshold bounds their number."""

    words: np.ndarray
    bands: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame) -> WordFrequencies:
        """Compute document frequency bands from the full text of every document."""
        texts = docs.select(sanitize_text().alias("text"))
        with temporary_tables(docs.sparkSession):
            counts_df = count_keys(texts, _get_distinct_word_hashes)
            counts = save(counts_df, "words", total="coalesce(sum(count), 0)")
            thresholds = np.maximum(
                np.multiply(FREQUENCY_BAND_THRESHOLDS, counts.metrics["total"]),
                MIN_DOC_FREQUENCY,
            )
            common_words = counts.rows.where(f"count >= {thresholds[0]}").toArrow()
        bands = np.searchsorted(thresholds, common_words["count"].to_numpy(), "right")
        return cls(
            common_words["key"].to_numpy().view(np.uint64), bands.astype(np.uint8)
        )

    def bands_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the frequency band of each word, or 0 for rare words."""
        index, bands = self._lookup
        return bands.take(index.get_indexer(hashes))

    @cached_property
    def _lookup(self) -> tuple[pd.Index, np.ndarray]:
        return pd.Index(self.words), np.pad(self.bands, (0, 1))


def get_word_classes(hashes: np.ndarray) -> np.ndarray:
    """Return each word's 1-based class id in ``WORD_CLASSES``, or 0 if it is not listed."""
    index, class_ids = _build_class_lookup()
    return class_ids.take(index.get_indexer(hashes))


@cache
def _build_class_lookup() -> tuple[pd.Index, np.ndarray]:
    words = split_words(
        pa.array(map(" ".join, WORD_CLASSES.values())), ALPHANUMERIC_TABLE
    )
    return pd.Index(words.hashes), np.append(
        offsets_to_row_indices(words.offsets) + 1, 0
    ).astype(np.uint8)


def _get_distinct_word_hashes(part: pa.RecordBatch) -> np.ndarray:
    words = split_words(part["text"], ALPHANUMERIC_TABLE)
    hashes = words.hashes.view(np.int64)
    return hashes[
        ~pd.Index(hashes + offsets_to_row_indices(words.offsets)).duplicated()
    ]

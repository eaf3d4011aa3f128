"""Detect licenses in documents by template matching. A template's mandatory words must match exactly."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from outcomelens.llm.batches import with_text_columns
from outcomelens.llm.license_templates import TEMPLATES, LicenseTemplate
from outcomelens.llm.token_automata import TokenAutomaton
from outcomelens.llm.words import ALPHANUMERIC, group_by_text_index, split_words

_RESULT_SCHEMA = "n_words long, matches array<struct<label:string,kind:string,first_word:long,end_word:long>>, score double"
# Number of mandatory words at which a template match scores 0.5.
_EVEN_ODDS_WORDS = 3


def with_licenses(
    documents: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Add the license matches found anywhere in each row's ``text``, without a shuffle.

    ``matches`` holds label, kind, first_word and end_word (exclusive), sorted by position and then by
    template order. ``n_words`` is the word count. ``score`` increases from 0 toward 1 with the number of
    mandatory words in the longest matching template. Null and empty texts have no matches, duplicate
    rows get identical results, and existing columns with the same names are replaced.
    """
    automata = [TokenAutomaton(template.markup) for template in templates]
    labels = pa.array([template.label for template in templates], pa.string())
    kinds = pa.array([template.kind for template in templates], pa.string())
    template_scores = np.array(
        [
            1 - _EVEN_ODDS_WORDS / (_EVEN_ODDS_WORDS + automaton.mandatory_words)
            for automaton in automata
        ]
    )

    def match_templates(texts: pa.Array) -> list:
        words = split_words(texts, ALPHANUMERIC)
        hashes = words.hashes()
        spans = [
            np.insert(automaton.matches(words, hashes), 0, i, axis=0)
            for i, automaton in enumerate(automata)
        ]
        spans = np.hstack([np.empty((3, 0), np.int64), *spans])
        template_idx, starts, ends = spans[:, np.argsort(spans[1], kind="stable")]
        text_idx = words.owners[starts]
        fields = [
            labels.take(template_idx),
            kinds.take(template_idx),
            starts - words.bounds[text_idx],
            ends - words.bounds[text_idx],
        ]
        matches = pa.StructArray.from_arrays(
            fields, ["label", "kind", "first_word", "end_word"]
        )
        scores = np.zeros(len(texts))
        np.maximum.at(scores, text_idx, template_scores[template_idx])
        return [
            words.counts,
            group_by_text_index(matches, text_idx, len(texts)),
            scores,
        ]

    return with_text_columns(documents, match_templates, _RESULT_SCHEMA)

"""Shared helpers for building query inputs from a data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from rolesift.operators.bank import Bank
from rolesift.operators.lexicon import upsert_domain_words, parse_dictionary_lines
from rolesift.operators.matching import Matcher
from rolesift.operators.profiles import TitleProfiles
from rolesift.operators.segmentation import Segmenter, words_of_postings
from rolesift.runtime import run_concurrently, new_scratch_folder
from rolesift.sources.data_folder import DataFolder
from rolesift.sources.deliveries import restore_deliveries
from rolesift.sources.dictionaries import restore_dictionaries
from rolesift.sources.inputs import materialize_words
from rolesift.sources.models import save_bank


class QueryContext(DataFolder):
    """Per-query access to a data folder's tables, lexicons and models."""

    def scratch(self, label: str) -> str:
        """Return the path of a new scratch folder on shared storage."""
        return new_scratch_folder(self.spark, label)

    @cached_property
    def segmenter(self) -> Segmenter:
        """A segmenter that uses only the base lexicon."""
        return Segmenter(self.table("base_lexicon"))

    def merged_lexicon(self) -> DataFrame:
        """Return the base lexicon with the domain dictionary words upserted."""
        domain_words = parse_dictionary_lines(self.table("domain_dict_lines")).filter(
            "reason IS NULL"
        )
        return upsert_domain_words(self.table("base_lexicon"), domain_words)

    def domain_segmenter(self) -> Segmenter:
        """Build a segmenter from the base lexicon and the domain dictionaries."""
        return Segmenter(self.merged_lexicon())

    def words(self) -> DataFrame:
        """Return the complete postings with their ``words``, for queries that scan them once."""
        return words_of_postings(self.texts("postings"), self.segmenter)

    def kept_words(self) -> DataFrame:
        """Materialize ``words()`` so queries that reuse it only segment the postings once."""
        return materialize_words(self.words())

    def profiles(self) -> TitleProfiles:
        """Build profiles for all titles, for queries that do not otherwise read the postings."""
        return TitleProfiles.from_words(self.words())

    def bank(self, kind: str | None = None) -> Bank:
        """Load the deployed models, optionally filtered by ``kind``."""
        return Bank.from_table(self.table("role_models"), kind)

    def screen_matcher(self) -> Matcher:
        """Build the single-role matcher from the deployed screening model and the base lexicon."""
        return Matcher(
            *run_concurrently(
                self.spark, lambda: self.segmenter, lambda: self.bank("screen")
            )
        )

    def bank_matcher(self) -> Matcher:
        """Build the multi-role matcher from the deployed model bank and the merged base and domain lexicon."""
        return Matcher(
            *run_concurrently(
                self.spark, self.domain_segmenter, lambda: self.bank("bank")
            )
        )

    def model_folder(self, bank: Bank) -> str:
        """Save the model bank to a new folder and return its path."""
        folder = self.scratch("model")
        save_bank(self.spark, bank, folder)
        return folder

    def dictionary_folder(self) -> str:
        """Restore the archived dictionary lines as text files in a new folder and return its path."""
        folder = self.scratch("dictionaries")
        restore_dictionaries(self.table("domain_dict_lines"), folder)
        return folder

    def export_folder(self, file_format: str) -> str:
        """Restore the archived raw crawler exports of one format to a new folder and return its path."""
        folder = self.scratch("exports")
        restore_deliveries(self.texts("posting_files"), folder, file_format)
        return folder

"""Speech transcripts assembled from recognised utterances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.text import words


def unique_utterances(utterances: DataFrame) -> DataFrame:
    """One row per (recording_id, seq); repeated rows are copies."""
    return utterances.dropDuplicates(["recording_id", "seq"])


def assemble_transcripts(utterances: DataFrame) -> DataFrame:
    """Per recording, the texts in ascending ``seq``, each followed by one space.

    A transcript is one value per recording, so each recording's utterances
    meet in one task; they are sorted there by ``seq``.
    """
    return (
        unique_utterances(utterances)
        .groupBy("recording_id")
        .agg(F.array_sort(F.collect_list(F.struct("seq", "text"))).alias("parts"))
        .select(
            "recording_id",
            F.array_join(F.transform("parts", lambda p: F.concat(p["text"], F.lit(" "))), "").alias("transcript"),
        )
    )


def transcript_word_count(utterances: DataFrame) -> DataFrame:
    """Word occurrences over all transcripts and the recordings containing each word.

    Utterances are joined with spaces, so no word spans two utterances and
    the counts come straight from the de-duplicated utterances, without
    building the transcripts.
    """
    return (
        unique_utterances(utterances)
        .select("recording_id", F.explode(words("text")).alias("word"))
        .groupBy("word", "recording_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("word")
        .agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("recordings"))
    )

"""Song metadata: ragged lines to songs, song-artist pairs and quality checks.

Two pair tables exist because the legacy job and the specification read the lines
differently (see ``cohortcast.functions.lines``):

* ``compat_pairs`` - the job's reading: trailing empty fields dropped, inner
  empty artist ids kept, blank lines ignored;
* ``song_artist_pairs`` - the documented reading: empty artist fields and
  empty song ids ignored.

Repeated lines repeat pairs, so a song listed twice credits its artists
twice.  ``pair_weights`` folds such repeats into a multiplicity so joins carry
one row per distinct pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.lines import (compat_fields, is_blank_line, line_fields,
                                        nonempty_artists)


def parse_song_lines(lines: DataFrame) -> DataFrame:
    """``(song_id, artist_ids)`` per non-blank line, the job's reading.

    ``'s,,a'`` gives ``[ '', a ]``, ``'s,a,,'`` gives ``[a]``, ``'s'`` gives
    ``[]``; no line raises.
    """
    fields = compat_fields(F.col("line"))
    return (lines.select(fields.alias("f")).where(F.col("f").isNotNull())
            .select(F.col("f")[0].alias("song_id"),
                    F.slice("f", 2, F.size("f")).alias("artist_ids")))


def compat_pairs(lines: DataFrame) -> DataFrame:
    """``(song_id, artist_id)`` per artist field of the job's reading."""
    return (parse_song_lines(lines)
            .select("song_id", F.explode("artist_ids").alias("artist_id")))


def song_artist_pairs(lines: DataFrame) -> DataFrame:
    """``(song_id, artist_id)`` per non-empty artist field of a line whose song
    field is not empty."""
    fields = line_fields(F.col("line"))
    return (lines.select(fields[0].alias("song_id"), nonempty_artists(fields).alias("a"))
            .where(F.col("song_id") != "")
            .select("song_id", F.explode("a").alias("artist_id")))


def pair_weights(pairs: DataFrame) -> DataFrame:
    """``(song_id, artist_id, weight)``: how many times each pair is listed."""
    return pairs.groupBy("song_id", "artist_id").agg(F.count(F.lit(1)).alias("weight"))


def catalogued_songs(lines: DataFrame) -> DataFrame:
    """Distinct first fields of all lines: the songs the metadata lists,
    with or without artists."""
    return lines.select(line_fields(F.col("line"))[0].alias("song_id")).distinct()


ISSUE_KINDS = ("blank", "no_artist", "empty_field", "trailing_comma", "space",
               "repeated", "conflict")


def song_metadata_issues(lines: DataFrame) -> DataFrame:
    """``(kind, lines)``: malformed or suspicious lines per kind.

    A line may fall in several kinds; kinds without lines are omitted.

    * ``blank`` - empty or only commas;
    * ``no_artist`` - not blank, but no non-empty field after the first;
    * ``empty_field`` - an empty field with a non-empty field after it;
    * ``trailing_comma`` - not blank and ending in a comma;
    * ``space`` - some field starts or ends with a space;
    * ``repeated`` - every copy of a line after its first;
    * ``conflict`` - the lines of a song id listed on two or more different
      lines.
    """
    line = F.col("line")
    fields = line_fields(line)
    blank = is_blank_line(line)
    per_line = lines.select(
        line,
        fields[0].alias("song_id"),
        blank.alias("blank"),
        (~blank & (F.size(nonempty_artists(fields)) == 0)).alias("no_artist"),
        # an empty field (at the start or between two commas) followed later
        # by a character that is not a comma, i.e. a non-empty field
        line.rlike("(^|,),.*[^,]").alias("empty_field"),
        (~blank & line.endswith(",")).alias("trailing_comma"),
        line.rlike("(^|,) | (,|$)").alias("space"),
    )
    # Repeats and conflicts are properties of groups of lines: one
    # aggregation by line text, then one by song id over distinct lines.
    by_line = per_line.groupBy("line", "song_id", "blank", "no_artist", "empty_field",
                               "trailing_comma", "space").agg(F.count(F.lit(1)).alias("n"))
    by_song = (by_line.where(F.col("song_id") != "")
               .groupBy("song_id")
               .agg(F.count(F.lit(1)).alias("distinct_lines"), F.sum("n").alias("n")))
    conflict_lines = (by_song.where(F.col("distinct_lines") >= 2)
                      .agg(F.sum("n").alias("lines"))
                      .select(F.lit("conflict").alias("kind"), "lines"))

    def flagged(kind: str):
        return F.sum(F.when(F.col(kind), F.col("n")).otherwise(0)).alias(kind)

    line_kinds = ISSUE_KINDS[:5]
    totals = by_line.agg(*[flagged(k) for k in line_kinds],
                         F.sum(F.col("n") - 1).alias("repeated"))
    stacked = totals.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), F.col(k).cast("long").alias("lines"))
        for k in (*line_kinds, "repeated")
    ])).alias("s")).select("s.kind", "s.lines")
    return (stacked.unionByName(conflict_lines)
            .where(F.col("lines").isNotNull() & (F.col("lines") > 0)))


# DuckDB statements over the raw tables, stating what the functions above return.
DOC_PAIRS_CTE = """doc_pairs AS (
    SELECT song_id, artist_id FROM (
        SELECT f[1] AS song_id, unnest(f[2:]) AS artist_id
        FROM (SELECT string_split(line, ',') AS f FROM song_meta_lines))
    WHERE song_id <> '' AND artist_id <> '')"""

COMPAT_PAIRS_CTE = """compat_songs AS (
    SELECT f[1] AS song_id, f[2:] AS artist_ids FROM (
        SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f
        FROM song_meta_lines WHERE regexp_replace(line, ',+$', '') <> '')),
compat_pairs AS (
    SELECT song_id, unnest(artist_ids) AS artist_id FROM compat_songs)"""

PARSE_SONG_LINES_SQL = f"WITH {COMPAT_PAIRS_CTE} SELECT song_id, artist_ids FROM compat_songs"

SONG_ARTIST_PAIRS_SQL = f"WITH {DOC_PAIRS_CTE} SELECT song_id, artist_id FROM doc_pairs"

SONG_METADATA_ISSUES_SQL = """
WITH l AS (
    SELECT line, string_split(line, ',') AS f,
           regexp_matches(line, '^,*$') AS blank FROM song_meta_lines),
k AS (
    SELECT line, f[1] AS song_id, blank,
           (NOT blank AND len(list_filter(f[2:], lambda x: x <> '')) = 0) AS no_artist,
           regexp_matches(line, '(^|,),.*[^,]') AS empty_field,
           (NOT blank AND suffix(line, ',')) AS trailing_comma,
           list_bool_or(list_transform(f, lambda x: prefix(x, ' ') OR suffix(x, ' '))) AS space
    FROM l),
flags AS (
    SELECT 'blank' AS kind, COUNT(*) FILTER (WHERE blank) AS lines FROM k
    UNION ALL SELECT 'no_artist', COUNT(*) FILTER (WHERE no_artist) FROM k
    UNION ALL SELECT 'empty_field', COUNT(*) FILTER (WHERE empty_field) FROM k
    UNION ALL SELECT 'trailing_comma', COUNT(*) FILTER (WHERE trailing_comma) FROM k
    UNION ALL SELECT 'space', COUNT(*) FILTER (WHERE space) FROM k
    UNION ALL SELECT 'repeated', CAST(SUM(n - 1) AS BIGINT)
        FROM (SELECT line, COUNT(*) AS n FROM k GROUP BY line)
    UNION ALL SELECT 'conflict', CAST(SUM(n) AS BIGINT) FROM (
        SELECT song_id, COUNT(*) AS n FROM k WHERE song_id <> ''
        GROUP BY song_id HAVING COUNT(DISTINCT line) >= 2))
SELECT kind, CAST(lines AS BIGINT) AS lines FROM flags WHERE lines > 0"""

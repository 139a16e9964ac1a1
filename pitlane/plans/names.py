"""Driver ids for a results sheet from a source that knows drivers only by misspelt names.

Two names within one edit of each other share a spelling once at most one letter is left
out of either. Each name is therefore filed under all such spellings and names meet by an
equi-join on them; the edit distance then decides. No name is compared with the whole list.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pitlane.session import ship_package


@F.pandas_udf(StringType())
def without_accents(text: pd.Series) -> pd.Series:
    """Text without combining marks, so that accented letters are plain ones."""
    return text.str.normalize("NFD").str.replace(r"[\u0300-\u036f]", "", regex=True)


def sheet_form(forename: str | Column, surname: str | Column) -> Column:
    """``SURNAME, FORENAME`` in capitals, without accents and outer blanks; NULL if either part is."""
    parts = [F.trim(F.col(c) if isinstance(c, str) else c) for c in (surname, forename)]
    return F.upper(without_accents(F.concat(parts[0], F.lit(", "), parts[1])))


def _spellings(name: str) -> Column:
    """The name and every form of it that lacks one letter."""
    text = F.col(name)
    shorter = F.transform(F.sequence(F.lit(1), F.length(text)), lambda n: F.concat(text.substr(F.lit(1), n - 1), text.substr(n + 1, F.length(text))))
    return F.explode(F.array_distinct(F.array_append(shorter, text))).alias("spelling")


def match_names_to_drivers(sheet: DataFrame, drivers: DataFrame) -> DataFrame:
    """The sheet's ``result_id`` and ``sheet_name`` with the driver whose name is at most one edit away.

    ``drivers`` has ``driverId`` and ``name``. The nearest name wins; among equally near ones
    a letter too many or too few is likelier than a wrong one, then the least id counts. A
    sheet name near nobody, or NULL, gets no driver. Equal sheet names are matched once.
    """
    ship_package(sheet.sparkSession)
    names = sheet.select(F.upper(without_accents(F.trim("sheet_name"))).alias("written"), "sheet_name").where("sheet_name IS NOT NULL").distinct()
    listed = (
        drivers.select(sheet_form("name.forename", "name.surname").alias("listed"), F.col("driverId").alias("driver_id"))
        .where(F.col("listed").isNotNull())
        .groupBy("listed")
        .agg(F.min("driver_id").alias("driver_id"))
    )
    met = names.select("sheet_name", "written", _spellings("written")).join(listed.select("listed", "driver_id", _spellings("listed")), "spelling")
    edits = F.levenshtein("written", "listed")
    likeliest = F.struct(edits, F.length("written") == F.length("listed"), "driver_id")
    found = met.where(edits <= 1).groupBy("sheet_name").agg(F.min_by("driver_id", likeliest).alias("driver_id"))
    return sheet.select("result_id", "sheet_name").join(found, "sheet_name", "left").select("result_id", "sheet_name", "driver_id")

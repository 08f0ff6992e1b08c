"""Product-code and direction expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_hs6(col) -> Column:
    """Remove dots, hyphens and Unicode white space; keep 6 characters.

    ``8507.60.00.00-4`` and ``8507 60 00`` both give ``850760``; a 4-digit
    heading stays 4 characters and so matches no catalogue code.
    """
    return F.substring(F.regexp_replace(col, r"(?U)[.\-\s]", ""), 1, 6)


def direction_from_cell(col) -> Column:
    """``I`` when the cell mentions import, ``E`` for export, else ``?``."""
    c = F.coalesce(col, F.lit(""))
    return (F.when(c.contains("進口"), "I")
            .when(c.contains("出口"), "E")
            .otherwise("?"))


def direction_from_name(name_col) -> Column:
    """Direction from an upper-cased file name, for files without the column."""
    u = F.upper(name_col)
    is_import = (u.contains("_I_") | u.contains("IMPORT") | u.contains("進口")
                 | u.startswith("I_"))
    is_export = (u.contains("_E_") | u.contains("EXPORT") | u.contains("出口")
                 | u.startswith("E_"))
    return F.when(is_import, "I").when(is_export, "E").otherwise("?")


def code_label(hs6) -> Column:
    """Dotted display code: ``850760`` becomes ``8507.60``."""
    c = F.col(hs6) if isinstance(hs6, str) else hs6
    return F.concat(F.substring(c, 1, 4), F.lit("."), F.substring(c, -2, 2))

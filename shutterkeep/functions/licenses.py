"""The photo service's license codes, with their URLs and attribution text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shutterkeep.functions.columns import ColumnLike, as_column

OPEN_LICENSES = (1, 2, 3, 4, 5, 6, 7, 8)
LICENSE_SITE = "https://licenses.example.org"


def _build_license_entry(path: str, verb: str, label: str) -> tuple[str, str]:
    url = f"{LICENSE_SITE}/{path}/"
    return url, f'{verb} <a rel="license" href="{url}">{label}</a>'


def _build_generic_license_entry(code: str, name: str) -> tuple[str, str]:
    return _build_license_entry(
        f"{code}/2.0", "is licensed under a", f"{name} 2.0 Generic License"
    )


# (URL, attribution clause) for each license, indexed by license code (0 to 8).
LICENSES = (
    ("", "is All Rights Reserved"),
    _build_generic_license_entry("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    _build_generic_license_entry("by-nc", "Attribution-NonCommercial"),
    _build_generic_license_entry("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
    _build_generic_license_entry("by", "Attribution"),
    _build_generic_license_entry("by-sa", "Attribution-ShareAlike"),
    _build_generic_license_entry("by-nd", "Attribution-NoDerivatives"),
    _build_license_entry("unrestricted", "has", "no known copyright restrictions"),
    _build_license_entry("government", "is", "a United States Government Work"),
)
_URLS = [url for url, _ in LICENSES]
_CLAUSES = [clause for _, clause in LICENSES]


def is_licensed(code: ColumnLike) -> Column:
    """Check whether the license permits copying the photo."""
    return as_column(code).isin(*OPEN_LICENSES)


def license_url(code: ColumnLike) -> Column:
    """Look up the license URL: empty for code 0, null for an unknown code."""
    return F.get(F.lit(_URLS), as_column(code))


def license_clause(code: ColumnLike) -> Column:
    """Look up the HTML clause that ends an attribution line; null for an unknown code."""
    return F.get(F.lit(_CLAUSES), as_column(code))


def license_code(url: ColumnLike) -> Column:
    """Look up the open license code for a URL; null if there is no match."""
    code = (F.array_position(F.lit(_URLS), as_column(url)) - 1).cast("int")
    return F.when(code > 0, code)

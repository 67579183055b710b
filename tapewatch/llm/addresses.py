"""URL parsing. All components are empty strings if the URL is null or has no ``://``."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
# Match the TLD, or a generic second-level domain under a country-code TLD (e.g. co.uk).
_SUFFIX_PATTERN = r"(?:(?:com?|org|net|edu|gov|ac)\.[a-z]{2}|[^.]*)\z"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))


def extract_host(url: Column | str) -> Column:
    """Extract the host between the first ``://`` and ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return _extract_url_part(url, 2)


def extract_suffix(host: Column | str) -> Column:
    """Extract the domain suffix, such as ``org`` or ``co.uk``."""
    return F.regexp_extract(host, rf"(?:\A|\.)({_SUFFIX_PATTERN})", 1)


def extract_domain(host: Column | str) -> Column:
    """Extract the registered domain: the suffix and its preceding label, if any."""
    return F.regexp_extract(host, rf"(?:\A|\.)((?:[^.]*\.)?{_SUFFIX_PATTERN})", 1)

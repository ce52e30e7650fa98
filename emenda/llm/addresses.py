"""URL parsing helpers. They never fail on malformed URLs and return an empty string for missing components."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_extract, regexp_substr

_URL_PATTERN = r"(?s)^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:]*)[^/?#]*([^#]*)"

# Matches a top-level domain, including any generic second-level label before a country code, as in "co.uk".
_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]*[^.0-9][^.]*)"


def extract_host(url: Column) -> Column:
    """Extract the lowercase host from a URL or bare hostname, excluding user info and port."""
    return lower(regexp_extract(coalesce(url.cast("string"), lit("")), _URL_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the path and query string from a URL, excluding the fragment."""
    return regexp_extract(coalesce(url.cast("string"), lit("")), _URL_PATTERN, 2)


def extract_domain_suffix(host: Column) -> Column:
    """Extract the suffix, e.g. ``de`` from ``blog.example.de``. Single-label hosts and IP addresses have none."""
    return regexp_extract(host, rf"\.({_SUFFIX_PATTERN})$", 1)


def extract_domain(host: Column) -> Column:
    """Extract the domain, e.g. ``example.de`` from ``blog.example.de``. A host with no suffix is returned as is."""
    return coalesce(
        regexp_substr(host, lit(rf"(?<![^.])[^.]+\.{_SUFFIX_PATTERN}$")), host
    )

"""Column expressions for parsing URLs. Malformed URLs never raise an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulark.llm.text import fold_case, or_empty

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the host, from after the first `://` up to `/`, `?` or `#`, and lowercase A-Z.

    Returns an empty string if the URL is null or lacks `://`.
    """
    return fold_case(F.regexp_extract(or_empty(url), _URL_PARTS_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, up to `?` or `#`. Returns an empty string if the URL is null or lacks `://`."""
    return F.regexp_extract(or_empty(url), _URL_PARTS_PATTERN, 2)


def url_key(url: Column | str) -> Column:
    """Build a SURT-style sort key that groups pages by domain.

    For example, `https://a.example.com/b?c#d` becomes `com,example,a)/b?c`. The key contains no spaces. A URL that is
    null or lacks `://` gets the key `)/`.
    """
    url = percent_encode_whitespace(or_empty(url))
    reversed_host = F.array_join(F.reverse(F.split(url_host(url), r"\.")), ",")
    path = F.coalesce(F.nullif(url_path(url), F.lit("")), F.lit("/"))
    return F.concat(
        reversed_host, F.lit(")"), path, F.regexp_extract(url, _URL_PARTS_PATTERN, 3)
    )


def percent_encode_whitespace(url: Column) -> Column:
    """Percent-encode spaces and control characters so that the URL is safe for line-based text formats."""

    def encode_char(character: Column) -> Column:
        return F.when(
            character <= " ", F.concat(F.lit("%"), F.hex(character))
        ).otherwise(character)

    return F.when(
        url.rlike(r"[\x00-\x20]"),
        F.array_join(F.transform(F.split(url, ""), encode_char), ""),
    ).otherwise(url)

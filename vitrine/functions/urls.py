"""URL jobs as column expressions: parts, classes, absolute and canonical
forms, query parameters and collection labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .binding import let
from .text import is_blank, strip

# scheme, netloc, path, query, fragment; the same split as urllib's urlparse
# for the URLs met in storefront payloads.
_URL = r"^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?$"


def scheme(u: Column) -> Column:
    return F.regexp_extract(u, _URL, 1)


def netloc(u: Column) -> Column:
    return F.regexp_extract(u, _URL, 2)


def path(u: Column) -> Column:
    return F.regexp_extract(u, _URL, 3)


def query(u: Column) -> Column:
    return F.regexp_extract(u, _URL, 4)


def fragment(u: Column) -> Column:
    return F.regexp_extract(u, _URL, 5)


def origin(u: Column) -> Column:
    return F.concat(scheme(u), F.lit("://"), netloc(u))


def classify(u: Column) -> Column:
    """search, product, collection or other, by the first marker found in the
    lower-cased path; query and host do not count."""
    p = F.lower(path(u))
    return (F.when(p.contains("/search"), "search")
            .when(p.contains("/products/"), "product")
            .when(p.contains("/collections/"), "collection")
            .otherwise("other"))


def absolutize_image(u: Column, base: Column) -> Column:
    """Strip; '//x' gains 'https:', '/x' gains the base, the rest is unchanged;
    blank stays blank."""
    s = F.coalesce(strip(u), F.lit(""))
    return (F.when(s.startswith("//"), F.concat(F.lit("https:"), s))
            .when(s.startswith("/"), F.concat(base, s))
            .otherwise(s))


def absolutize_product(u: Column, base: Column) -> Column:
    """Strip; anything not starting with 'http' gets the base prefixed as is;
    blank stays blank."""
    s = F.coalesce(strip(u), F.lit(""))
    return (F.when(s == "", s)
            .when(s.startswith("http"), s)
            .otherwise(F.concat(base, s)))


def product_handle(u: Column) -> Column:
    """The path text after '/products/' up to '/', '?' or '#', stripped; NULL
    without one."""
    h = strip(F.regexp_extract(path(u), r"/products/([^/?#]+)", 1))
    return F.when(h != "", h)


def canonical_product_url(u: Column, base: Column) -> Column:
    """base/products/handle, losing host, collection, query and fragment."""
    h = product_handle(u)
    return F.when(h.isNotNull(), F.concat(base, F.lit("/products/"), h))


def product_url_from_handle(base: Column, handle: Column) -> Column:
    """base/products/handle, blank without a handle."""
    return F.when(is_blank(handle), F.lit("")).otherwise(
        F.concat(base, F.lit("/products/"), handle))


def _percent_safe(c: Column) -> Column:
    # Python's unquote leaves a stray '%' as it is; escape it so the JVM
    # decoder accepts the value.
    return F.regexp_replace(c, r"%(?![0-9A-Fa-f]{2})", "%25")


def form_decode(c: Column) -> Column:
    """Decode a query component: '+' is a space, then percent escapes."""
    return F.coalesce(F.try_url_decode(_percent_safe(c)), c)


def form_encode(c: Column) -> Column:
    """Encode like urllib's quote_plus: '~' stays, '*' is escaped."""
    e = F.url_encode(c)
    return F.replace(F.replace(e, F.lit("%7E"), F.lit("~")), F.lit("*"), F.lit("%2A"))


def query_pairs(q: Column) -> Column:
    """The query as an ordered array of decoded (k, v) structs, blank values
    kept, empty pieces skipped."""
    pieces = F.filter(F.split(q, "&"), lambda x: x != "")
    return F.transform(pieces, lambda x: F.struct(
        form_decode(F.regexp_extract(x, r"^([^=]*)", 1)).alias("k"),
        form_decode(F.regexp_extract(x, r"^[^=]*=?(.*)$", 1)).alias("v")))


def first_param(u: Column, key: str) -> Column:
    """First non-empty value of a query parameter, or NULL."""
    vals = F.filter(query_pairs(query(u)), lambda p: (p["k"] == key) & (p["v"] != ""))
    return F.try_element_at(vals, F.lit(1))["v"]


def set_param(u: Column, key: str = "width", value: str = "400") -> Column:
    """Replace a query parameter in place or append it. Repeated keys collapse
    to their last value at their first position; blank values and the
    fragment are kept; the query is re-encoded."""
    def with_url(u: Column) -> Column:
        def with_pairs(pairs: Column) -> Column:
            def with_keys(keys: Column) -> Column:
                merged = F.transform(keys, lambda k: F.struct(
                    k.alias("k"),
                    F.when(k == key, F.lit(value)).otherwise(
                        F.element_at(F.filter(pairs, lambda p: p["k"] == k), -1)["v"])
                     .alias("v")))
                merged = F.when(F.array_contains(keys, key), merged).otherwise(
                    F.array_append(merged, F.struct(F.lit(key).alias("k"),
                                                    F.lit(value).alias("v"))))
                return F.array_join(F.transform(merged, lambda p: F.concat(
                    form_encode(p["k"]), F.lit("="), form_encode(p["v"]))), "&")
            return let(F.array_distinct(F.transform(pairs, lambda p: p["k"])), with_keys)
        q = let(query_pairs(query(u)), with_pairs)
        n = netloc(u)
        s = scheme(u)
        f = fragment(u)
        head = F.concat(F.when(s != "", F.concat(s, F.lit(":"))).otherwise(F.lit("")),
                        F.when(n != "", F.concat(F.lit("//"), n)).otherwise(F.lit("")),
                        path(u))
        out = F.concat(head, F.lit("?"), q,
                       F.when(f != "", F.concat(F.lit("#"), f)).otherwise(F.lit("")))
        return F.when(is_blank(u), u).otherwise(out)
    return let(u, with_url)


def collection_handle(u: Column) -> Column:
    """The segment after 'collections' when the path starts with it, else ''."""
    parts = F.split(F.regexp_replace(path(u), r"^/+|/+$", ""), "/")
    return F.when((F.size(parts) >= 2) & (F.element_at(parts, 1) == "collections"),
                  F.element_at(parts, 2)).otherwise(F.lit(""))


def segment_after_collections(u: Column) -> Column:
    """The path segment after the first 'collections' segment anywhere, else ''."""
    parts = F.split(F.regexp_replace(path(u), r"^/+|/+$", ""), "/")
    idx = F.array_position(parts, "collections")
    return F.coalesce(F.when(idx > 0, F.try_element_at(parts, (idx + 1).cast("int"))),
                      F.lit(""))


def feed_url(u: Column) -> Column:
    """origin + path (trailing '/' removed) + '/products.json'."""
    return F.concat(origin(u), F.regexp_replace(path(u), r"/+$", ""), F.lit("/products.json"))


def title_case(c: Column) -> Column:
    """Capitalise each run of letters and lower the rest, like Python's
    str.title() ("women's" gives "Women'S")."""
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    return F.array_join(F.transform(runs, lambda r: F.when(
        r.rlike(r"^\p{L}"),
        F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
        .otherwise(r)), "")

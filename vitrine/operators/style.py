"""Style labels and primary images, by store profile."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions import loose as L
from ..functions import urls
from ..functions.text import is_blank, strip
from .sizes import COMMA, distinct_values

_STYLE_TAG = r"(?i)^style[:_\-]"


def tag_list(tags: Column) -> Column:
    """Tags as a list: a JSON list as it is, one text split on commas
    (stripped, blanks dropped)."""
    text = F.when(L.kind(tags) == "STRING", F.try_variant_get(tags, "$", "string"))
    split = F.filter(F.transform(F.split(text, ","), lambda t: strip(t)), lambda t: t != "")
    listed = F.try_variant_get(tags, "$", "array<string>")
    return F.coalesce(F.when(text.isNotNull(), split), listed, F.array().cast("array<string>"))


def style_from_options_or_tags(options: Column, tags: Column) -> Column:
    """Values of the first option named 'style', even if empty; without one,
    the rest of each tag starting 'style:', 'style_' or 'style-' in any case;
    distinct exact values, placeholders dropped, comma-joined."""
    opt = F.try_element_at(F.filter(options, lambda o: F.lower(strip(o["name"])) == "style"),
                           F.lit(1))
    tagged = F.transform(F.filter(tag_list(tags), lambda t: strip(t).rlike(_STYLE_TAG)),
                         lambda t: F.substring(strip(t), 7, 1 << 30))
    values = F.when(opt.isNotNull(), opt["values"]).otherwise(tagged)
    return F.array_join(distinct_values(values, False, True), COMMA)


def derive_style(profile: Column, p: dict[str, Column]) -> Column:
    """Style by profile: pinned_variant options or tags; discovery ``type``
    if non-blank, else ``product_type``; strict_list ``product_type``;
    multi_collection the title; search_api ``mfield_global_title_type``."""
    return F.coalesce(
        F.when(profile == "pinned_variant", style_from_options_or_tags(p["options"], p["tags"]))
         .when(profile == "discovery",
               F.when(is_blank(p["type"]), p["product_type"]).otherwise(p["type"]))
         .when(profile == "strict_list", p["product_type"])
         .when(profile == "multi_collection", p["title"]),
        F.lit(""))


def _obj_src(v: Column) -> Column:
    return F.when(L.kind(v).startswith("OBJECT"), strip(F.try_variant_get(v, "$.src", "string")))


def image_discovery(images_raw: Column, featured: Column, base: Column) -> Column:
    """First image (text or its src) even if blank; without images, a
    non-blank text featured_image; absolutised and width-capped."""
    first = F.try_element_at(images_raw, F.lit(1))
    first_val = F.when(L.kind(first) == "STRING", F.try_variant_get(first, "$", "string")) \
        .when(L.kind(first).startswith("OBJECT"),
              F.coalesce(F.try_variant_get(first, "$.src", "string"), F.lit("")))
    feat = F.when((L.kind(featured) == "STRING")
                  & ~is_blank(F.try_variant_get(featured, "$", "string")),
                  F.try_variant_get(featured, "$", "string"))
    raw = F.coalesce(first_val, feat)
    return F.when(raw.isNotNull(), urls.set_param(urls.absolutize_image(raw, base)))


def image_multi_collection(image: Column, images_raw: Column) -> Column:
    """``image.src``, else the first image's src (objects only); width-capped."""
    main = _obj_src(image)
    first = _obj_src(F.try_element_at(images_raw, F.lit(1)))
    raw = F.when(main != "", main).when(first != "", first)
    return F.when(raw.isNotNull(), urls.set_param(raw))


def image_first_src(images_raw: Column) -> Column:
    """The first image's src (strict_list)."""
    return F.try_variant_get(F.try_element_at(images_raw, F.lit(1)), "$.src", "string")


def image_pinned(variant: Column, image: Column, images_raw: Column) -> Column:
    """A variant's featured_image src, its image src, the product image src,
    then the first image (its src, or the text)."""
    def nonempty(c):
        return F.when(c != "", c)
    first = F.try_element_at(images_raw, F.lit(1))
    first_val = F.when(L.kind(first).startswith("OBJECT"),
                       F.coalesce(F.try_variant_get(first, "$.src", "string"), F.lit(""))) \
        .otherwise(F.try_variant_get(first, "$", "string"))
    return F.coalesce(nonempty(variant["featured_image"]), nonempty(variant["image"]),
                      nonempty(F.try_variant_get(image, "$.src", "string")), first_val)

"""Typed product, variant, option and search-item fields from VARIANT JSON.

Loose JSON is resolved once here: every variant keeps its price texts and both
the strict (JSON true) and the truthy reading of ``available``. Later jobs
read plain columns and arrays of structs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions import loose as L

PRODUCT_TEXT_FIELDS = ("handle", "title", "vendor", "product_type", "type", "body_html",
                       "description", "created_at")


def _variant_struct(v: Column) -> Column:
    avail = L.get(v, "$.available", "variant")
    qty = L.get(v, "$.inventory_quantity", "variant")
    return F.struct(
        L.get(v, "$.id").alias("id"),
        L.get(v, "$.title").alias("title"),
        L.get(v, "$.price").alias("price"),
        L.get(v, "$.compare_at_price").alias("compare_at_price"),
        L.is_json_true(avail).alias("avail_true"),
        L.truthy(avail).alias("avail_truthy"),
        L.number(qty).alias("qty"),
        L.get(v, "$.option1").alias("option1"),
        L.get(v, "$.option2").alias("option2"),
        L.get(v, "$.option3").alias("option3"),
        L.image_src(L.get(v, "$.featured_image", "variant")).alias("featured_image"),
        L.image_src(L.get(v, "$.image", "variant")).alias("image"),
    )


def _option_struct(o: Column) -> Column:
    return F.struct(
        L.get(o, "$.name").alias("name"),
        L.get(o, "$.position").alias("position"),
        F.coalesce(L.get(o, "$.values", "array<string>"),
                   F.array().cast("array<string>")).alias("values"),
    )


def product_columns(p: Column) -> list[Column]:
    """Typed columns of a product object held as VARIANT ``p``."""
    cols = [L.get(p, "$.id").alias("product_id")]
    cols += [L.get(p, f"$.{name}").alias(name) for name in PRODUCT_TEXT_FIELDS]
    cols += [
        L.get(p, "$.available", "variant").alias("product_available"),
        L.get(p, "$.tags", "variant").alias("tags"),
        L.get(p, "$.image", "variant").alias("image"),
        L.image_src(L.get(p, "$.image", "variant")).alias("image_src"),
        F.coalesce(L.variant_array(p, "$.images"), F.array().cast("array<variant>"))
         .alias("images_raw"),
        F.transform(F.coalesce(L.variant_array(p, "$.images"), F.array().cast("array<variant>")),
                    L.image_src).alias("images"),
        L.get(p, "$.featured_image", "variant").alias("featured_image"),
        F.transform(F.coalesce(L.variant_array(p, "$.options"), F.array().cast("array<variant>")),
                    _option_struct).alias("options"),
        F.transform(F.coalesce(L.variant_array(p, "$.variants"), F.array().cast("array<variant>")),
                    _variant_struct).alias("variants"),
    ]
    return cols


# Search items: stock keys in priority order (product level; variants also
# use the last two), and description keys in priority order.
PRODUCT_STOCK_KEYS = ("available", "isAvailable", "inStock", "in_stock", "stock", "inventory",
                      "inventory_quantity")
VARIANT_STOCK_KEYS = PRODUCT_STOCK_KEYS + ("inventoryQuantity", "qty")
DESCRIPTION_KEYS = ("description", "descriptionHtml", "description_html", "body", "body_html",
                    "bodyHtml", "contents", "content", "mfield_global_description",
                    "mfield_description", "longDescription", "shortDescription")


def item_columns(it: Column) -> list[Column]:
    """Typed columns of a search result item held as VARIANT ``it``."""
    cols = [L.get(it, "$.id").alias("item_id")]
    cols += [L.get(it, f"$.{k}").alias(k) for k in
             ("brand", "name", "msrp", "price", "imageUrl", "mfield_global_title_type",
              "ss_variants")]
    cols.append(L.get(it, "$.url").alias("url_item"))
    cols.append(F.array(*[L.get(it, f"$.{k}", "variant") for k in PRODUCT_STOCK_KEYS])
                .alias("stock_values"))
    cols.append(F.array(*[L.get(it, f"$.{k}") for k in DESCRIPTION_KEYS])
                .alias("description_candidates"))
    return cols


# Names of the columns ``product_columns`` adds.
PRODUCT_COLUMN_NAMES = ("product_id",) + PRODUCT_TEXT_FIELDS + (
    "product_available", "tags", "image", "image_src", "images_raw", "images",
    "featured_image", "options", "variants")

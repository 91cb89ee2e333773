"""Classifiers of web paths, app screens, traffic sources and orders.

Each classifier is a column expression over one hit or row, evaluated inside
whole-stage code generation. Multi-label classifiers return an array of
labels that the reports explode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagtrail.config import APP_UID_PREFIXES

# Page categories: 1 top, 2 all listings, 3 shop, 4 brand, 5 category,
# 6 other search, 7 product, 8 other, 9 all.
TOP, LISTING, SHOP, BRAND, CATEGORY, SEARCH, PRODUCT, OTHER, ALL = range(1, 10)

# Optional listing prefix of lower-case letters and '-' (such as 'men-').
_P = "([a-z-]*)"


def stripped_path(path: Column) -> Column:
    """Path without one leading '/sp' and without anything from the first '?'."""
    return F.substring_index(F.regexp_replace(path, "^/sp", ""), "?", 1)


def web_device(path: Column) -> Column:
    """Report device of a web hit: 2 (smartphone) under '/sp/', else 1 (PC)."""
    return F.when(path.startswith("/sp/"), 2).otherwise(1).cast("tinyint")


def _excluded(s: Column, product: Column) -> Column:
    """Pages left out of the listing categories 2-6."""
    return (s.isin("/shop/", "/brand/", "/category/") | product | s.startswith("/help/")
            | s.endswith("/info/"))


def web_page_labels(path: Column) -> Column:
    """All categories (1-9) of a web page path, as an array of ints."""
    s = stripped_path(path)
    product = s.rlike(r"^/shop/[^/]+/goods/[^/]+/$") | s.contains("goods-sale")
    excl = _excluded(s, product)
    top = s.isin("/", "/default.html")
    listing = s.rlike(f"^/{_P}(shop|brand|category|search)/") & ~excl

    def entity(kind: str) -> Column:
        pattern = f"^/{_P}{kind}/[^/]+/$"
        prefix = F.regexp_extract(s, pattern, 1)
        return s.rlike(pattern) & (prefix != "home-") & ~excl

    search = s.rlike(f"^/{_P}search/") & ~excl
    labels = [
        F.when(top, TOP), F.when(listing, LISTING), F.when(entity("shop"), SHOP),
        F.when(entity("brand"), BRAND), F.when(entity("category"), CATEGORY),
        F.when(search, SEARCH), F.when(product, PRODUCT),
        F.when(~(top | listing | product), OTHER), F.lit(ALL),
    ]
    return F.filter(F.array(*labels), lambda x: x.isNotNull())


def web_entity(path: Column) -> tuple[Column, Column]:
    """(kind, slug) of a shop (kind 1) or brand (kind 2) page path, else NULLs."""
    s = stripped_path(path)
    m = F.regexp_extract(s, f"^/{_P}(shop|brand)/([^/]+)/$", 2)
    slug = F.regexp_extract(s, f"^/{_P}(shop|brand)/([^/]+)/$", 3)
    kind = F.when(m == "shop", 1).when(m == "brand", 2).cast("tinyint")
    return kind, F.when(kind.isNotNull(), slug)


def version_at_least(version: Column, major: int, minor: int, patch: int) -> Column:
    """Numeric comparison of dotted versions ('5.10.0' is above '5.4.0'); NULL if unparsable."""
    parts = F.split(version, r"\.")
    num = lambda i: F.coalesce(F.try_element_at(parts, F.lit(i)).try_cast("int"), F.lit(0))
    ok = version.rlike(r"^[0-9]+(\.[0-9]+)*$")
    key = F.array(num(1), num(2), num(3))
    return F.when(ok, key >= F.array(F.lit(major), F.lit(minor), F.lit(patch)))


def query_number(screen: Column, name: str) -> Column:
    """Value of query parameter ``name`` when it is all digits, else NULL."""
    v = F.regexp_extract(screen, f"[?&]{name}=([0-9]+)(&|$)", 1)
    return F.when(v != "", v.try_cast("bigint"))


def app_screen_labels(screen: Column, hit_type: Column, app_version: Column, os_name: Column) -> Column:
    """Categories of an app hit: 1, 2, 4, 5, 6, 7, 8 for screen views, 9 for every hit.

    Top: 'home/' screens from iOS 5.4.0 or Android 5.0.0 on, and the history,
    new-item and favourite screens of lower versions (numeric comparison).
    """
    view = hit_type == "APPVIEW"
    new_app = F.when(os_name == "ios", version_at_least(app_version, 5, 4, 0)).otherwise(
        version_at_least(app_version, 5, 0, 0))
    is_new = F.coalesce(new_app, F.lit(False))
    is_old = F.coalesce(~new_app, F.lit(False))
    nz = lambda c: F.coalesce(c, F.lit(False))
    top = view & nz((is_new & screen.startswith("home/"))
                    | (is_old & screen.isin("history", "newitem", "favorite")))
    product = view & nz(screen.contains("/goods/") | screen.startswith("goods-sale"))
    listing = view & nz((screen.startswith("search/") | screen.contains("/search/"))
                        & ~screen.rlike(r"^search/top($|\?)"))
    brand = listing & query_number(screen, "p_tbid").isNotNull()
    category = listing & ~brand & query_number(screen, "p_tycid").isNotNull()
    other_search = listing & ~brand & ~category
    labels = [
        F.when(top, TOP), F.when(listing, LISTING), F.when(brand, BRAND), F.when(category, CATEGORY),
        F.when(other_search, SEARCH), F.when(product, PRODUCT),
        F.when(view & ~(top | listing | product), OTHER), F.lit(ALL),
    ]
    return F.filter(F.array(*labels), lambda x: x.isNotNull())


def traffic_source_class(medium: Column, source: Column, network: Column) -> Column:
    """Landing source class, first match wins: 1 organic, 2 mail, 3 ads,
    4 direct (not from the cloud provider network), 5 LINE, 6 other."""
    return (F.when(medium == "organic", 1)
            .when(medium.isin("email", "mailmag", "mailpersonal"), 2)
            .when(medium == "cpc", 3)
            .when((source == "(direct)") & ~F.coalesce(network == "cloud provider", F.lit(False)), 4)
            .when(medium.isin("line", "linepersonal"), 5)
            .otherwise(6).cast("int"))


def is_app_uid(uid: Column) -> Column:
    cond = F.lit(False)
    for p in APP_UID_PREFIXES:
        cond = cond | uid.startswith(p)
    return cond


def member_id_of(value: Column) -> Column:
    """Member id text: starts with an ASCII digit, no '%', an integer; else NULL."""
    return F.when(value.rlike("^[0-9]+$"), value.try_cast("bigint"))

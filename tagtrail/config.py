"""Business constants of the shop's tagging and reporting conventions.

Values here must stay equal to the conventions used when the sites were
tagged; they are stated plainly so that a reader can check them.
"""

from __future__ import annotations

from datetime import date

# Business time zone. Session start times are UTC seconds; every visit time,
# order time and delivery time is Tokyo wall clock.
BUSINESS_ZONE = "Asia/Tokyo"

# Properties of the analytics session log.
WEB_PROPERTIES = ("web_main", "web_other")
APP_PROPERTIES = ("ios", "android")
REPORT_WEB_PROPERTY = "web_main"
# OS codes: 1 iOS, 2 Android (app properties and in-app traffic sources).
OS_CODES = {"ios": 1, "android": 2}

# Checkout-complete page, web path (after removing a leading '/sp').
CHECKOUT_PATH = "/order/complete/"

# Crawler device signature (language, browser, browser version).
BOT_SIGNATURE = ("en-us", "Chrome", "41.0.2272.96")

# Mobile-carrier mail domains: an address ending in one of these is a mobile
# (feature phone) address for transactional mail.
MOBILE_MAIL_SUFFIXES = (
    "@docomo.example.jp",
    "@ezweb.example.jp",
    "@softbank.example.jp",
    "@i.example.jp",
)

# All guest orders share this member id.
GUEST_MEMBER_ID = 1000000

# New-arrival mail campaigns: new goods and used goods editions.
NEW_ARRIVAL_CAMPAIGNS = (9000, 9010)

# App tokens of the native apps start with one of these prefixes.
APP_UID_PREFIXES = ("S6", "S9")

# Mail list types of the daily audience snapshot.
MAIL_LIST_TYPES = (1, 1003, 1004)

# Push opt-in categories of a device: personalised, digest, real-time, mass.
PUSH_OPT_IN_CATEGORIES = (1, 2, 5, 6)

# Android model families that remain supported; every other Android model and
# every iOS model other than 'iPhone' is unsupported.
SUPPORTED_ANDROID_MODEL_PREFIXES = ("SO-", "SC-", "SH-")
SUPPORTED_IOS_MODEL = "iPhone"

# App measurement-error events: category starts with the first or equals the second.
ERROR_EVENT_PREFIX = "scan_error"
ERROR_EVENT_NAME = "measurement_error"

# Retention of stored marts and the daily recompute window.
DAILY_RETENTION_MONTHS = 25
MONTHLY_RETENTION_MONTHS = 24
MART_WINDOW_DAYS = 8
ATTRIBUTION_WINDOW_DAYS = 8

# Default run dates of the jobs: the daily jobs run for RUN_DATE (covering the
# days before it) and the monthly jobs report REPORT_MONTH.
RUN_DATE = date(2024, 3, 15)
REPORT_MONTH = date(2024, 3, 1)
# The device-support extract looks at the two months before this day.
DEVICE_CHECK_DATE = date(2024, 4, 1)
# Item-attribution inputs (purchases, favourites) start here by default.
OUTCOMES_SINCE = date(2024, 3, 7)
# First order day of the credit over all channels: eight days into the session log.
CREDIT_SINCE = date(2024, 1, 9)
# The first quarter of the current mail system; before it the older one sent everything.
QUARTER = (date(2024, 1, 1), date(2024, 4, 1))

# Database users whose queries and sessions may run for long: the administrator, the scheduler and batch jobs.
EXEMPT_DB_USERS = "ADMIN|SCHEDULER|.*_BATCH"

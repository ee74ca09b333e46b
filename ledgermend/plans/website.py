"""Website captcha settings after the upgrade.

The old captcha keys are copied into the new key columns on every website,
and the default website gets the new provider settings.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermend.operators.mutate import update_where
from ledgermend.operators.select import copy_columns

# Old key columns and the new columns they move to.
CAPTCHA_KEY_COLUMNS = {
    "recaptcha_key_site": "recaptcha_v2_site_key",
    "recaptcha_key_secret": "recaptcha_v2_secret_key",
}

# Provider settings of the default website.
CAPTCHA_SETTINGS = {
    "recaptcha_v2_enabled": True,
    "recaptcha_v2_resp_attr": "h-captcha-response",
    "recaptcha_v2_html_class": "h-captcha",
    "recaptcha_v2_api_url": "https://js.hcaptcha.com/1/api.js",
    "recaptcha_v2_verify_url": "https://api.hcaptcha.com/siteverify",
}


def captcha_settings(websites: DataFrame, default_website_id: int,
                     keys: Mapping[str, str] = CAPTCHA_KEY_COLUMNS,
                     settings: Mapping[str, object] = CAPTCHA_SETTINGS) -> DataFrame:
    """Copy the old keys on every website, then set the provider settings on the default one."""
    copied = copy_columns(websites, keys)
    return update_where(copied, F.col("id") == default_website_id, dict(settings))

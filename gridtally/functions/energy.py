"""Energy units, tariff constants and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gas volume to energy: volume correction 1.02264 times a calorific value of
# 39.1 MJ per cubic metre, divided by 3.6 MJ per kWh.
GAS_KWH_PER_M3 = 1.02264 * 39.1 / 3.6

# Tax multiplier applied to gas and import charges (5% VAT); export credit is untaxed.
TAX_MULTIPLIER = 1.05

# Half-hour slots per day; a slot carries 1/48 of the day's standing charge.
SLOTS_PER_DAY = 48
SLOT_MINUTES = 30

# Price of the overnight battery top-up, GBP per kWh.
TOPUP_PRICE_GBP_PER_KWH = 0.07

# Tariff labels and the meter channels.
LABEL_IMPORT = "electricity import"
LABEL_EXPORT = "electricity export"
LABEL_GAS = "gas"
TARIFF_LABELS = (LABEL_IMPORT, LABEL_EXPORT, LABEL_GAS)
CHANNELS = ("electric_import", "electric_export", "gas")


def gas_m3_to_kwh(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col * F.lit(GAS_KWH_PER_M3)


def scenario_label(capacity) -> Column:
    """``'<capacity> kWh battery'`` with the capacity in shortest decimal form.

    ``5.0`` prints as ``5``, ``2.5`` as ``2.5`` and ``10000000.0`` as ``10000000``.
    """
    cap = F.col(capacity) if isinstance(capacity, str) else capacity
    text = cap.cast("string")
    # Very large and small numbers come with an exponent, which a decimal writes out.
    plain = F.when(text.contains("E"), F.call_function(
        "format_number", text.try_cast("decimal(38,18)"), F.lit("0.##################")))
    plain = F.coalesce(plain, text)
    return F.concat(F.regexp_replace(plain, r"\.0$", ""), F.lit(" kWh battery"))

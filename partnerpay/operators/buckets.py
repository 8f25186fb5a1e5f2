"""Bonus buckets: credit types grouped into report columns.

Rules are data: each bucket is a predicate over the trimmed, upper-cased
credit type. ``~W`` in the business rules means ``LIKE 'CT%W%'`` (``_`` is a
one-character wildcard). The statement, summary and contract reports use
different rules on purpose; they are kept apart.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from partnerpay.functions.codes import contains_word, norm


class Pred:
    """A composable predicate over a code column."""

    def __init__(self, fn: Callable[[Column], Column]):
        self.fn = fn

    def __call__(self, code: Column) -> Column:
        return self.fn(code)

    def __and__(self, other: "Pred") -> "Pred":
        return Pred(lambda c: self(c) & other(c))

    def __or__(self, other: "Pred") -> "Pred":
        return Pred(lambda c: self(c) | other(c))

    def __invert__(self) -> "Pred":
        return Pred(lambda c: ~self(c))


def like(*patterns: str) -> Pred:
    def fn(c: Column) -> Column:
        out = F.lit(False)
        for p in patterns:
            out = out | c.like(p)
        return out
    return Pred(fn)


def has(*words: str) -> Pred:
    """Any ``~W`` of the words."""
    return like(*[contains_word(w) for w in words])


def codes(*values: str) -> Pred:
    return Pred(lambda c: c.isin(list(values)))


# Handset-plan prefixes of the subsidy and share families; the partial
# clawback variants exist for the four mobile and home plans only.
HANDSET_PLANS = ("CVHA", "CVHU", "CMHA", "CMHU", "CHHA", "CHHU")
PARTIAL_PLANS = ("CMHA", "CMHU", "CHHA", "CHHU")


def family(x: str) -> tuple[str, ...]:
    """The 16 codes of family ``x``: each plan's code, its clawback, and the
    partial clawbacks."""
    return tuple(
        [f"CT_{p}_{x}" for p in HANDSET_PLANS]
        + [f"CT_{p}_{x}_BACK" for p in HANDSET_PLANS]
        + [f"CT_{p}_PARTIAL_{x}_BACK" for p in PARTIAL_PLANS]
    )


# Credit types routed to the statement's tariff, promotion and MRC-share
# columns besides the pattern rules (activation, first-renewal and
# subsequent-renewal payments), and one legacy subsidy clawback.
STATEMENT_TARIFF_CODES = ("CT_SMARTY_PAYMENTACTIVATION_BACK", "CT_SMARTY_PAYMENTACTIVATION",
                          "CT_SMARTY_DATA_PAYMENTACTIVATION")
RENEWAL_CONNECTION_CODES = ("CT_OMRC_RENEWAL_CONNECTION", "CT_OMRC_RENEWAL_CONNECTION_BACK")
STATEMENT_PROMOTION_CODES = RENEWAL_CONNECTION_CODES + (
    "CT_SMARTY_PAYMENTFIRSTRENEWAL", "CT_SMARTY_DATA_PAYMENTFIRSTRENEWAL", "CT_SMARTY_FIRSTRENEWAL_BACK")
STATEMENT_MRCSHARE_CODES = ("CT_SMARTY_PAYMENT_SUBRENEWAL", "CT_SMARTY_DATA_PAYMENT_SUBRENEWAL",
                            "CT_SMARTY_PAYMENTSUBRENEWAL_BACK")
LEGACY_SUBSIDY_CODES = ("CT_SMARTY_LEGACY_COMMISSION_BACK",)

ADVANCE_CODES = ("CT_ADVANCE_ADJ", "CT_ADVANCE_BACK_ADJ")
MISC = like("CT_MANUAL%", "CT_VOLUME_ADJ_BP%")
VOLUME = like("CT_VOLUME_ADJ%")
TOPUP = codes("CT_PAYG_NONITU_TOPUP1")
REVSHARE = codes("CT_PAYG_NONITU_REVSHARE")
REBATE = codes("CT_PAYG_ITU_REBATE", "CT_PAYG_ITU_ENHANCED_REBATE", "CT_PAYG_NONITU_REBATE")
NOT_ADDON = ~has("ADDON")

# Dealer statement (largest credit per bucket).
STATEMENT_BUCKETS: Mapping[str, Pred] = {
    "tariff_bonus": NOT_ADDON & (has("TARIFF", "RECURRING", "MONTHLY_RENEWAL") | codes(*STATEMENT_TARIFF_CODES)),
    "promotion_bonus": has("DEVICE", "HANDSET") | codes(*STATEMENT_PROMOTION_CODES),
    "mrcshare_bonus": (NOT_ADDON & has("MRCSHARE")) | codes(*STATEMENT_MRCSHARE_CODES),
    "advance_payment_bonus": codes(*ADVANCE_CODES),
    "usim_refund": has("USIM"),
    "miscellaneous": MISC,
    "volume_bonus": VOLUME,
    "tactical_bonus": codes("CT_CMHA_TACTICAL"),
    "addon_bonus": has("ADDON") & ~codes(*family("ADDON_MRCSHARE"), *family("ADDON_SUBSIDY")),
    "mrcsubsidy_bonus": codes(*family("SUBSIDY"), *LEGACY_SUBSIDY_CODES),
    "addon_mrcshare_bonus": codes(*family("ADDON_MRCSHARE")),
    "addon_mrcsubs_bonus": codes(*family("ADDON_SUBSIDY")),
    "payg_topup_bonus": TOPUP,
    "payg_revshare": REVSHARE,
    "payg_rebate": REBATE,
}

# Dealer summary and partner bucket pivot (sum per bucket, 0 when none).
SUMMARY_BUCKETS: Mapping[str, Pred] = {
    "tariff": NOT_ADDON & has("TARIFF", "MRCSHARE", "SUBSIDY", "RECURRING", "MONTHLY_RENEWAL"),
    "promotion": has("DEVICE", "HANDSET") | codes(*RENEWAL_CONNECTION_CODES),
    "addon": has("ADDON"),
    "advance": codes(*ADVANCE_CODES),
    "usim": has("USIM"),
    "misc": MISC,
    "volume": VOLUME,
    "topup": TOPUP,
    "revshare": REVSHARE,
    "rebate": REBATE,
}

# Contract economics (largest credit per bucket).
CONTRACT_BUCKETS: Mapping[str, Pred] = {
    "tariff_mrc": NOT_ADDON & has("MRCSHARE", "TARIFF", "RECURRING", "MONTHLY_RENEWAL"),
    "promo_subsidy": has("DEVICE", "HANDSET"),
    "tariff_subsidy": codes(*family("SUBSIDY")),
    "addon_mrc": has("ADDON") & ~codes(*family("ADDON_SUBSIDY")),
    "addon_subsidy": codes(*family("ADDON_SUBSIDY")),
}


def bucket_flags(buckets: Mapping[str, Pred], code: Column | str) -> dict[str, Column]:
    """One boolean column per bucket; a null code matches no bucket."""
    c = norm(code)
    return {name: F.coalesce(rule(c), F.lit(False)) for name, rule in buckets.items()}


def pivot_sum(buckets: Mapping[str, Pred], code: Column | str, amount: Column | str) -> list[Column]:
    """``SUM(CASE WHEN rule THEN amount ELSE 0 END)`` per bucket."""
    amt = F.col(amount) if isinstance(amount, str) else amount
    return [F.sum(F.when(flag, amt).otherwise(F.lit(0))).alias(name)
            for name, flag in bucket_flags(buckets, code).items()]

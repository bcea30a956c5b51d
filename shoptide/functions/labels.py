"""Display labels for the dashboard."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels for gender, paying and non-paying users, and the catch-all bucket for small categories.
MALE, FEMALE = "男", "女"
PAYING = "消费用户"
NOT_PAYING = "非消费用户"
OTHERS = "其他"

# Age band labels mapped to their minimum age.
AGE_BANDS = {"20岁以下": 0, "20岁至29岁": 20, "30岁以上": 30}

# Page ids mapped to their labels, in purchase funnel order.
FUNNEL_STEPS = {
    "home": "首页",
    "good_detail": "商品详情",
    "cart": "加购物车",
    "trade": "订单",
    "payment": "支付",
}


def gender_label(gender: Column) -> Column:
    """Return the male label for exactly ``M`` and the female label for anything else, including null."""
    return F.when(gender == "M", MALE).otherwise(FEMALE)


def age_band(age: Column) -> Column:
    """Return the age band label, or null if the age is unknown."""
    return F.coalesce(
        *[
            F.when(age >= min_age, label)
            for label, min_age in reversed(AGE_BANDS.items())
        ]
    )


def funnel_step_number(page_id: Column) -> Column:
    """Return the page's 1-based funnel step, or null for pages outside the funnel."""
    return F.coalesce(
        *[
            F.when(page_id == page, step)
            for step, page in enumerate(FUNNEL_STEPS, start=1)
        ]
    )

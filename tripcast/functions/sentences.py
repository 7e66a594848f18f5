"""Korean sentences shown to users, keyed by the label a rule produces.

The texts are fixed product copy; two of them (the fare sentence and the
"similar temperature" sentence) have no closing full stop on purpose.
"""

# Exchange rate level against the 500-quote mean.
RATE_LEVEL = {
    "low": "환율이 낮은 편이에요.",
    "high": "환율이 높은 편이에요.",
    "fair": "환율이 적절해요.",
}

# Exchange rate trend from the 5-, 10- and 60-quote means.
RATE_TREND = {
    "rising": "환율이 계속 오르고 있어요.",
    "recent_rise": "환율이 최근 올랐어요.",
    "falling": "환율이 계속 내리고 있어요.",
    "recent_fall": "환율이 최근 내렸어요.",
    "flat": "환율이 큰 변화가 없어요.",
}

# Fare sentence: lowest and mean round-trip price in won.
FARE_TEMPLATE = "지금의 최저가는 %d원, 평균 가격은 %d원이에요"

# Weather description: lead-in, comfort sentence, comparison sentence.
WEATHER_LEAD = "한 달 뒤는"
WEATHER_TITLE = "날씨"
COMFORT_BEST = "가장 즐기기 좋은 시기에요."
COMFORT_FINE = "여행하기 적당한 시기에요."
COMFORT_BY_REASON = {
    "justNotGood": "여행하기 조금 불편한 날씨에요.",
    "tempLow": "많이 추워 여행하기 불편한 시기에요.",
    "tempHigh": "많이 더워 여행하기 불편한 시기에요.",
    "snow": "눈이 많이 와 조금 불편한 시기에요.",
    "rain": "비가 많이 와 조금 불편한 시기에요.",
}
COMPARISON = {
    "similar": "지금의 한국 기온과 비슷해요",
    "lowerHere": "지금의 한국 기온보다는 낮아요.",
    "higherHere": "지금의 한국 기온보다는 높아요.",
}

"""Models trained on the star schema: order line loss prediction, next-year forecasting and customer clustering."""

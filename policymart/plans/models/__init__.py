"""Models trained on history: clustering, lapse risk, next offers, forecasts and customer value."""

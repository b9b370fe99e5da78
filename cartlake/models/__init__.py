"""Models trained on event data: recommendations, propensity, segmentation, demand forecasting and price estimation."""

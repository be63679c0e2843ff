"""Order history models: basket analysis, demand forecasting, segmentation and recommendations."""

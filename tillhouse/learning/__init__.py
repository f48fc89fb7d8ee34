"""Models trained on the sales fact table: segmentation, prediction, forecasting and recommendations."""

"""Models trained on billing data: risk, forecasting, segmentation, labels and anomaly detection."""

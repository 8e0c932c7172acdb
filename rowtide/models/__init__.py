"""Models trained on the shop's history: risk, demand, segmentation, recommendations and categories."""

"""Real-time statistics and fraud detection on the ad-click stream."""

"""Site traffic: page flows, funnels, volumes and log quality."""

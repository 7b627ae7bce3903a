"""Sessions: aggregations, task filters, length reports and sampling."""

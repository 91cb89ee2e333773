"""Jobs composed from the operators: attribution, funnels, reports, extracts."""

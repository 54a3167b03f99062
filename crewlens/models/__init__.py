"""Statistical models of retention, pay, attrition risk and well-being."""

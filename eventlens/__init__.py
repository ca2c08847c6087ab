"""Real-time analytics and risk control for e-commerce event logs, built on PySpark."""

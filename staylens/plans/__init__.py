"""Multi-step plans: report batches, stored report results and exports."""

"""Models trained on a graph and its communities.

Every account prediction is held out: it does not depend on the account's own label. Comparing
predictions with known labels therefore measures out-of-sample accuracy, and a large discrepancy
indicates an anomalous account.
"""

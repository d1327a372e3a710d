"""moodlens: trading results against market mood, as Spark DataFrame jobs.

The library joins a daily sentiment index (a 0-100 fear-and-greed score with a
published band) to an exchange fill log and answers four kinds of question:

* how profit, activity and buying differ by sentiment regime;
* whether a profitable day can be predicted from the day's features or from the
  days before it;
* what kinds of trader there are;
* how two rule-based sentiment strategies would have performed.

Every operator is a function from DataFrames to DataFrames, declared with the
DataFrame API so that Catalyst prunes columns, pushes filters into the scans and
plans the shuffles.  ``moodlens.plans`` wires the operators into named jobs that
read the raw tables from a folder.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

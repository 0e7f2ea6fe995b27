"""Unit-of-measure and currency conversion for prices."""

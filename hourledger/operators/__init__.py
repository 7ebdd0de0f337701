"""Generic DataFrame operators. All are independent of the timesheet domain and handle key skew."""

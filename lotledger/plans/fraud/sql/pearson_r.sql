-- The aggregate r of columns x and y, null if either is constant.
if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r

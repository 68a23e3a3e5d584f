"""A plain row-by-row implementation of the model update, used as the expected
answer in tests.  It keeps the state in dictionaries and loops over rows."""

import math


class SequentialModel:
    def __init__(self, eta=0.01, eps=1e-12):
        self.eta = eta
        self.eps = eps
        self.n = {}
        self.mean = {}
        self.m2 = {}
        self.w = {}
        self.b = 0.0

    @staticmethod
    def _ok(v):
        return v is not None and isinstance(v, (int, float)) and math.isfinite(v)

    def _z(self, name, v):
        if not self._ok(v) or self.n.get(name, 0) == 0:
            return 0.0
        var = self.m2[name] / self.n[name]
        std = math.sqrt(max(var, 0.0))
        if std <= self.eps * abs(self.mean[name]):
            return 0.0
        return (v - self.mean[name]) / std

    def learn_many(self, rows):
        """rows: list of (dict feature -> value, label)."""
        if not rows:
            return
        names = set()
        for x, _ in rows:
            names.update(x)
        for name in sorted(names):
            vals = [x[name] for x, _ in rows if name in x and self._ok(x[name])]
            self.w.setdefault(name, 0.0)
            if not vals:
                self.n.setdefault(name, 0)
                self.mean.setdefault(name, 0.0)
                self.m2.setdefault(name, 0.0)
                continue
            c = len(vals)
            mb = sum(vals) / c
            qb = sum((v - mb) ** 2 for v in vals)
            n0 = self.n.get(name, 0)
            if n0 == 0:
                self.n[name], self.mean[name], self.m2[name] = c, mb, qb
            else:
                n = n0 + c
                d = mb - self.mean[name]
                self.mean[name] += d * c / n
                self.m2[name] += qb + d * d * n0 * c / n
                self.n[name] = n
        m = len(rows)
        grad_w = {k: 0.0 for k in self.w}
        grad_b = 0.0
        for x, y in rows:
            z = {k: self._z(k, x.get(k)) for k in self.w}
            r = sum(self.w[k] * z[k] for k in self.w) + self.b - y
            for k in self.w:
                grad_w[k] += r * z[k]
            grad_b += r
        for k in self.w:
            self.w[k] -= 2 * self.eta * grad_w[k] / m
        self.b -= 2 * self.eta * grad_b / m

    def learn_one(self, x, y):
        self.learn_many([(x, y)])

    def predict(self, x):
        return sum(self.w[k] * self._z(k, x.get(k)) for k in self.w) + self.b

"""Small labelled pages that the main-text weights are fitted to.

All pages are made up.  The main text stands between ``{{`` and ``}}``.  They
cover the usual ways of marking up a page: article and main elements, named
containers, bare markup, and wrappers named after the sidebar, menu or form
that they hold next to the main text.
"""

LABELLED_PAGES = [
    """<html><head><title>Harbour news</title><style>p{margin:0}</style></head><body><nav><ul><li><a href="/">Home</a></li>
    <li><a href="/ships">Ships</a></li></ul></nav><div class="ad">Buy rope today at half price</div>{{<article><h1>The old pier</h1>
    <p>The pier was built in 1902.</p><p>It still stands, and <b>boats</b> tie up there every day.</p></article>}}<footer>&copy; Harbour news</footer></body></html>""",
    """<html><body><header><a href="/">Garden letters</a></header><main>{{<article><h2>Pruning roses</h2><p>Cut above a bud in early spring.</p>
    <ul><li>Use sharp shears</li><li>Burn what is diseased</li></ul><p>Water well afterwards.</p></article>}}<aside>More about roses and other shrubs</aside></main>
    <section class="comments"><h3>Comments</h3><p>Great advice, my roses look better than ever before!</p></section><footer>About us</footer></body></html>""",
    """<html><body><div id="menu"><a href="/a">News</a> <a href="/b">Sport</a></div><div id="content">{{<h1>Rain expected</h1>
    <p>Rain will reach the coast by noon.</p><p>Winds stay light.</p>}}</div><div id="sidebar"><p>Most read this week: five ways to dry a tent</p></div>
    <div class="footer">All rights reserved by the weather office</div></body></html>""",
    """<html><body><div class="cookie-notice">We use cookies to improve this site. <button>Accept</button></div><div class="header">Kitchen notes</div>
    <div class="post-body">{{<h2>Flat bread</h2><p>Mix flour, water and salt.</p><p>Rest the dough for an hour.</p><p>Bake it hot.</p>}}</div>
    <form action="/join"><label>Your address</label><input name="a"><button>Join our letter</button></form><div class="related">Also try: corn bread, rye bread</div></body></html>""",
    """<html><body><p><a href="/">Up</a> | <a href="/next">Next</a></p>{{<h1>Notes on tides</h1><p>Tides follow the moon. The highest come at new and full moon,
    when sun and moon pull in one line.</p><p>In narrow bays the water piles up and can rise by many metres within six hours.</p>}}<hr><p><a href="/map">Site map</a></p></body></html>""",
    """<html><body><table><tr><td><a href="/1">One</a></td><td><a href="/2">Two</a></td></tr></table><div>{{<p>The library opens at nine on weekdays
    and closes when the last reader leaves.</p><p>Books may be kept for a month.</p>}}</div><div><a href="/help">Help</a> <a href="/legal">Legal</a></div></body></html>""",
    """<html><body><main>{{<h1>Choosing a kite</h1><p>Start with a small one.</p><div class="advert">Kites on sale now, order before Friday</div>
    <p>Learn to launch it alone.</p>}}</main><div>Posted on Monday by the editors of this magazine</div></body></html>""",
    """<html><body><div>Free delivery on all orders this week only, see our shop for details</div>{{<article><p>Short notice.</p></article>}}
    <div>You are reading the village paper, printed since 1890 by the same family</div></body></html>""",
    """<html><body><div class="site has-sidebar"><div class="entry-content">{{<h1>Mending nets</h1><p>Lay the net flat and look for torn knots first.</p>
    <p>Cut loose ends away, then tie new meshes from the top row down.</p><p>Let tarred twine dry for a day.</p>}}</div>
    <div class="sidebar"><a href="/1">Knots</a> <a href="/2">Boats</a></div></div></body></html>""",
    """<html><body><div class="content-sidebar-wrap"><div class="post">{{<h2>Baking rye</h2><p>Rye dough is sticky and needs wet hands.</p><p>Give it a long rest in a cool room,
    and bake it in a closed pot for an hour.</p>}}</div><div class="widget related"><a href="/w">Wheat</a> <a href="/o">Oats</a></div></div><div class="footer">Printed by the mill</div></body></html>""",
    """<html><body><form id="pageform" action="/"><div class="menu"><a href="/">Start</a> <a href="/all">All</a></div><div id="content">{{<h1>Winter ferry</h1>
    <p>The ferry leaves at eight and at noon from December on.</p><p>In strong wind it stays in the harbour, and a bus runs over the bridge.</p>}}</div></form></body></html>""",
    """<html><body><div class="share"><a href="/s">Send this</a></div><article class="post category-notices">{{<h1>Road closed</h1><p>The mill road is closed until the bridge is mended.</p>
    <p>Walkers can use the path by the river.</p>}}</article><div class="comments"><p>I walked there today, and the path is so muddy that boots are no use at all, so better
    wait for a week of sun before you try it with children or a dog.</p><p>Thanks for telling us, we will go round by the church then and see you there.</p></div></body></html>""",
    """<html><body><div class="page with-sidebar"><div class="navbar"><a href="/">Up</a></div><div>{{<h1>Old clocks</h1><p>Wind an old clock once a week, always on the same day.</p>
    <p>Never turn its hands back, since that can bend the striking wheel.</p>}}</div></div><div class="newsletter">Get one letter a month</div></body></html>""",
    """<html><body class="plain"><div class="nav-left"><div class="menu"><a href="/a">Bees</a></div>{{<p>Bees leave the hive when the air is warmer than ten degrees.</p>
    <p>On cold days they stay close together and keep the queen warm.</p>}}</div></body></html>""",
    """<html><body><div id="no-header">{{<p>The well behind the school gives clean water again.</p><p>It was closed for two years after the flood.</p>}}</div><div class="footer">Village board</div></body></html>""",
    """<html><body><article>{{<h1>Lost cat</h1><p>A grey cat was found near the station.</p>}}<div class="comments"><p>That looks like the cat of my aunt, who lives two streets from there and has
    looked for it since Sunday.</p><p>I have seen it too, it sat under the bench all morning and would not come out.</p></div></article></body></html>""",
    """<html><body><article>{{<h1>Market day</h1><p>The market opens at seven this week.</p>}}<div id="comments" class="replies"><p>Will the cheese stand from the valley be there again, as it was
    in spring?</p><p>Yes, and they bring honey too, but come early because it is gone by nine.</p></div></article></body></html>""",
    """<html><body><section class="no-sidebar">{{<p>Salt keeps the path free of ice down to ten degrees of frost.</p><p>Below that, sand is the better choice.</p>}}</section></body></html>""",
    """<html><body><div id="form-layout">{{<p>Write the name of the boat on both sides of the bow.</p><p>Letters must be as tall as a hand.</p>}}</div><p><a href="/rules">Rules</a></p></body></html>""",
    """<html><body><div class="topbar-fixed">{{<p>The choir meets in the old barn on Thursdays.</p><p>New voices are welcome, and nobody has to read notes.</p>}}</div></body></html>""",
    """<html><body><article class="post hentry tag-navigation">{{<h1>New buoys</h1><p>Two green buoys now mark the sand bank.</p><p>Keep them to your right when you come in.</p>}}</article>
    <div class="sidebar"><p>This harbour has been looked after by the same society since the great storm, and we are glad of every new member who can row, paint or cook.</p>
    <p>Come by on Saturday for soup.</p></div></body></html>""",
]
